"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity of
at least a threshold. Table keys are formed by combining every left part with every right
part of two small collections of minhashes. So ``parts`` x ``parts`` tables cost only
2 x ``parts`` parts, which is the square root of the usual number of hashes.

Documents that meet under some key form candidate groups. Within a group, links are confirmed
on the full shingle sets. Equal sets are reduced to one document first, so that a large group
of copies costs no more than one document.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.llm.tasks import as_bytes, map_batches, staged
from paystar.llm.text_hash import mix, shingle_sets
from paystar.operators.graph import connected_components
from paystar.session import ship_package

_FACTORS = np.random.default_rng(22).integers(0, 2**63, (2, 64, 8), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _signatures(texts: DataFrame, parts: int, part_hashes: int) -> DataFrame:
    """(id, n_shingles, set_digest, left, right) of every text; a text without words has no parts."""
    factors = _FACTORS[:, :parts, :part_hashes].reshape(-1)

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, digests, sides = [], [], ([], [])
        for start in range(0, batch.num_rows, 500):
            for shingles in shingle_sets(as_bytes(batch.column(1).slice(start, 500))):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                if not len(shingles):
                    for side in sides:
                        side.append([])
                    continue
                least = np.full(len(factors), np.iinfo(np.uint64).max)
                for at in range(0, len(shingles), 10_000):
                    np.minimum(least, (shingles[at : at + 10_000, None] * factors).min(0), out=least)
                joined = np.zeros((2, parts), np.uint64)
                for column in np.moveaxis(least.reshape(2, parts, part_hashes), 2, 0):
                    joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + column)
                for side, values in zip(sides, joined.view(np.int64)):
                    side.append(values)
        longs = pa.list_(pa.int64())
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sides[0], longs), pa.array(sides[1], longs)],
            ["id", "n_shingles", "set_digest", "left", "right"])

    return map_batches(texts, sign, "id bigint, n_shingles bigint, set_digest binary, left array<bigint>, right array<bigint>")


def _shared_parts(sets: DataFrame) -> DataFrame:
    """(vertex, left, right): each document's parts that another document has too.

    Documents meet only under keys of such parts, and few texts have many. So most keys are never formed.
    """
    sides = [F.transform(side, lambda value, i: F.struct(F.lit(side).alias("side"), F.xxhash64(F.lit(side), i, value).alias("part")))
             for side in ("left", "right")]
    parts = sets.select("set_digest", "vertex", F.explode(F.concat(*sides)).alias("p")).select("set_digest", "vertex", "p.*")
    # read back from files, a join with it can split a part that many documents share
    shared = staged(parts.groupBy("part").agg(F.min("vertex").alias("v"), F.max("vertex").alias("last")).where("v < last").select("part"), "near-parts")
    of = lambda side: F.collect_list(F.when(F.col("side") == side, F.col("part"))).alias(side)
    return parts.join(shared, "part").groupBy("set_digest", "vertex").agg(of("left"), of("right")).select("vertex", "left", "right")


def _candidate_edges(sets: DataFrame) -> DataFrame:
    """(u, v): each document that shares a key, with the smallest document of that key."""
    shared = staged(_shared_parts(sets), "near-shared")
    keys = shared.select("vertex", "right", F.explode("left").alias("a")).select("vertex", "a", F.explode("right").alias("b")).select(
        "vertex", F.xxhash64("a", "b").alias("key"))
    # read back from files, a join with it can split a key that many documents share
    first = staged(keys.groupBy("key").agg(F.min("vertex").alias("v"), F.max("vertex").alias("last")).where("v < last"), "near-keys")
    return keys.join(first.select("key", "v"), "key").where("vertex > v").select(F.col("vertex").alias("u"), "v").distinct()


def similar_pairs_merged(sets: list[np.ndarray], threshold: int) -> np.ndarray:
    """A component number for each set, where sets with 100 x intersection >= threshold x union are linked.

    Intersections of one set with all others are counted through an index of the shingles.
    Work ends early once everything is connected.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    posting, begin = owner[order], np.concatenate([[0], np.cumsum(np.bincount(shingle))])
    component, at = np.arange(n), np.concatenate([[0], np.cumsum(sizes)])
    for i in range(n):
        own = shingle[at[i] : at[i + 1]]
        counts = begin[own + 1] - begin[own]
        ends = np.cumsum(counts)
        if not len(ends) or ends[-1] == len(own):
            continue
        places = np.arange(ends[-1]) + np.repeat(begin[own] - ends + counts, counts)
        shared = np.bincount(posting[places], minlength=n)
        linked = component[(shared > 0) & (100 * shared >= threshold * (sizes[i] + sizes - shared))]
        if (linked != linked[0]).any():
            component[np.isin(component, linked)] = linked.min()
            if (component == component[0]).all():
                break
    return component


def _links(members: DataFrame, keys: list[str], threshold: int) -> DataFrame:
    """(u, v) edges that connect similar documents within each group of ``keys``."""
    ship_package(members.sparkSession)

    def link(table: pa.Table) -> pa.Table:
        vertex = table.column("vertex").to_numpy()
        component = similar_pairs_merged(shingle_sets(as_bytes(table.column("text"))), threshold)
        least = np.full(len(vertex), np.iinfo(np.int64).max)
        np.minimum.at(least, component, vertex)
        root = least[component]
        return pa.table({"u": vertex[root != vertex], "v": root[root != vertex]})

    return members.select(*keys, "vertex", "text").groupBy(*keys).applyInArrow(link, "u bigint, v bigint")


def _confirmed_edges(texts: DataFrame, sets: DataFrame, threshold: int, block_shingles: int) -> DataFrame:
    """Edges between similar documents of each candidate group.

    A group of up to ``block_shingles`` shingles is compared in one task. A larger one is cut
    into blocks. At first, each block is compared with itself and a few documents that all blocks
    share. If that leaves a group in several components, all pairs of its blocks are compared.
    """
    edges = staged(_candidate_edges(sets), "near-candidates")
    both = edges.select(F.col("u").alias("vertex")).union(edges.select(F.col("v").alias("vertex"))).distinct()
    grouped = staged(connected_components(both, edges).join(sets.select("vertex", "n_shingles"), "vertex")
                     .withColumnRenamed("component_id", "group"), "near-groups")
    blocks = grouped.groupBy("group").agg(
        F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("n_blocks"), F.count(F.lit(1)).alias("n_members"))
    spot = F.pmod(F.xxhash64("vertex"), F.lit(1 << 40))
    # read back from files, its size is known, and Spark shuffles all texts only where it is too large to broadcast
    placed = staged(grouped.join(blocks, "group").select(
        "vertex", "group", "n_blocks", F.pmod(spot, F.col("n_blocks")).cast("int").alias("block"),
        (spot / (1 << 40) < 8 / F.col("n_members")).alias("shared")), "near-places")
    members = staged(texts.join(placed, texts["id"] == placed["vertex"]).drop("id"), "near-members")
    everywhere = F.when(F.col("shared"), F.sequence(F.lit(0), F.col("n_blocks") - 1)).otherwise(F.array("block"))
    found = staged(_links(members.withColumn("block", F.explode(everywhere)), ["group", "block"], threshold), "near-links")
    large = members.where("n_blocks > 1").select("vertex", "group")
    if large.isEmpty():
        return found
    split = (
        connected_components(large.select("vertex").distinct(), found.join(large.select(F.col("vertex").alias("u")), "u", "left_semi"))
        .join(large, "vertex").groupBy("group").agg(F.min("component_id").alias("a"), F.max("component_id").alias("b")).where("a < b")
    )
    pairs = F.transform(F.sequence(F.lit(0), F.col("n_blocks") - 1),
                        lambda other: F.struct(F.least("block", other).alias("p"), F.greatest("block", other).alias("q")))
    crossed = members.join(split.select("group"), "group", "left_semi").withColumn("pair", F.explode(pairs)).select("*", "pair.*")
    return found.union(_links(crossed, ["group", "p", "q"], threshold))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: int = 75,
                    parts: int = 12, part_hashes: int = 3, block_shingles: int = 1_000_000) -> DataFrame:
    """(id, n_shingles, component_id, kept): one row per document with the smallest id linked to it.

    ``threshold`` is the least similarity in hundredths. With the defaults, a pair at similarity
    0.75 meets in some table with probability 0.997, and at 0.8 with 0.9996. At 0.35, as between texts from one template, it is
    0.17, and at 0.2 it is 0.008. Documents without words are linked with nothing. Rows that repeat an id count as one document where links are
    followed. Rows with a null id are kept, and their component is that of their equals, if any.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    signed = staged(_signatures(texts, parts, part_hashes), "near-signatures")
    sets = staged(
        signed.where("n_shingles > 0 and id is not null").groupBy("set_digest")
        .agg(F.min("id").alias("vertex"), F.first("n_shingles").alias("n_shingles"), F.first("left").alias("left"), F.first("right").alias("right")),
        "near-sets")
    edges = _confirmed_edges(texts, sets, threshold, block_shingles)
    component = connected_components(sets.select("vertex").distinct(), edges)
    by_set = sets.join(component, "vertex").select("set_digest", "component_id")
    own = F.coalesce("component_id", "id")
    return signed.join(by_set, "set_digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", own.alias("component_id"), F.coalesce(own == F.col("id"), F.lit(True)).alias("kept"))
