"""Nearest vectors by inner product, from a small-world graph for each shard.

Vectors are dealt into shards of bounded size by a hash of their components. Each shard gets its own graph
(``graph_index``), stored as one row of flat arrays. Queries travel in blocks to every shard, and the best
rows of all shards are merged. Shards keep their size as the table grows, and so does the share of true
neighbours that is found. Equal vectors are one node of a graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystar.llm.graph_index import ROW, build_levels, lifted, search
from paystar.llm.tasks import map_batches, staged
from paystar.session import ship_package

_SHARD_BYTES = 64 << 20


def _usable(vectors: DataFrame) -> DataFrame:
    """(id, vector, size): vectors as binary doubles; without ids, null and zero vectors, and null or non-finite components."""

    def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
        packed = []
        for v in batch.column(1):
            x = np.zeros(0) if not v.is_valid else v.values.cast(pa.float64()).to_numpy(zero_copy_only=False)
            packed.append(x.tobytes() if x.any() and np.isfinite(x).all() else None)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["id", "vector"])

    return map_batches(vectors, pack, "id bigint, vector binary").where("id is not null and vector is not null").withColumn("size", F.length("vector"))


def _parts(rows: DataFrame, most: int, column: str) -> DataFrame:
    """(size, ``column``): how many parts of ``most`` rows, and of bounded bytes, the vectors of each size need.

    It is small enough to broadcast: even 100 TB of vectors can't have more than 5 million different sizes.
    """
    room = F.greatest(F.lit(1), F.least(F.lit(most), F.floor(F.lit(_SHARD_BYTES) / F.col("size"))))
    return rows.groupBy("size").agg(F.count(F.lit(1)).alias("n")).select("size", F.ceil(F.col("n") / room).cast("int").alias(column))


def build_index(vectors: DataFrame, most_wanted: int, shard_size: int = 10_000) -> DataFrame:
    """(size, shard, vectors, ids, copies, levels): one row with the graph of each shard, for ``vectors`` as (id, vector, size).

    A node has the ``most_wanted`` smallest ids of its equal vectors, as no search returns more of them.
    """
    place = F.row_number().over(Window.partitionBy("size", "vector").orderBy("id"))
    nodes = vectors.withColumn("place", place).where(F.col("place") <= most_wanted).groupBy("size", "vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    nodes = staged(nodes, "search-nodes")
    shard = F.pmod(F.xxhash64("vector"), F.col("n_shards")).cast("int")
    dealt = nodes.join(F.broadcast(_parts(nodes, shard_size, "n_shards")), "size").select("size", shard.alias("shard"), F.xxhash64("vector", F.lit("order")).alias("order"), "vector", "ids")

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by([("order", "ascending"), ("vector", "ascending")])
        flat = b"".join(table.column("vector").to_pylist())
        levels = build_levels(lifted(np.frombuffer(flat).reshape(table.num_rows, -1)))
        ids = table.column("ids").to_pylist()
        return pa.table({
            "size": table.column("size")[:1], "shard": table.column("shard")[:1], "vectors": [flat],
            "ids": [np.concatenate(ids).astype(np.int64).tobytes()], "copies": [np.array([len(i) for i in ids], np.int64).tobytes()],
            "levels": pa.array([[links.tobytes() for links in levels]], pa.list_(pa.binary()))})

    graphs = dealt.groupBy("size", "shard").applyInArrow(build, "size int, shard int, vectors binary, ids binary, copies binary, levels array<binary>")
    return staged(graphs, "search-graphs")


def _best_rows(names: np.ndarray, queries: np.ndarray, vectors: np.ndarray, levels: list[np.ndarray], ids: np.ndarray, copies: np.ndarray,
               k: int, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(numbers of queries, ids, scores) of up to ``k`` rows for each query, which never finds its own id."""
    begin, first = np.cumsum(copies) - copies, 0
    for nodes in search(lifted(vectors), levels, queries, width):
        part, own = queries[first : first + len(nodes)], names[first : first + len(nodes)]
        scores = np.where(nodes >= 0, (vectors[nodes] * part[:, None]).sum(2), -np.inf)
        # any of the k + 1 best rows is a copy of one of the k + 1 best nodes
        order = np.lexsort((ids[begin[nodes]], -scores))[:, : k + 1]
        nodes, scores = np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)
        query, at = np.nonzero(scores > -np.inf)
        node, score = nodes[query, at], scores[query, at]
        each = copies[node]
        copy = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        found, query, score = ids[np.repeat(begin[node], each) + copy], np.repeat(query, each), np.repeat(score, each)
        other = found != own[query]
        found, query, score = found[other], query[other], score[other]
        order = np.lexsort((found, -score, query))
        found, query, score = found[order], query[order], score[order]
        top = np.arange(len(query)) - np.searchsorted(query, query) < k
        yield first + query[top], found[top], score[top]
        first += len(nodes)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            width: int = 200, shard_size: int = 10_000, queries_at_once: int = 2000) -> DataFrame:
    """(query_id, rank, id, score): for each of ``queries``, the ``k`` vectors found with the largest inner product.

    Both tables have integer ids and arrays of numbers, and any further columns are ignored. A query's own id is no
    candidate for it. Ranks start at 1, and equal scores go by the smaller id. Scores are computed in double precision
    from the vectors as given. Rows without an id, null and zero vectors, and vectors with null or non-finite components take
    no part. Vectors are compared with those of their own length. Equal queries are one query, and different ones that
    share an id have ranks of their own. With ``width``
    nodes looked at in each shard, at least 0.9 of the true neighbours are found among unrelated vectors of 64
    components; a larger width finds more.
    """
    ship_package(vectors.sparkSession)
    columns = lambda df: df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"))
    index = build_index(_usable(columns(vectors)), k + 1, shard_size)
    asked = staged(_usable(columns(queries)).distinct(), "search-queries")
    block = F.pmod(F.xxhash64("id", "vector"), F.col("n_blocks"))
    blocks = (
        asked.join(F.broadcast(_parts(asked, queries_at_once, "n_blocks")), "size").groupBy("size", block.alias("block"))
        .agg(F.collect_list(F.struct("id", "vector", F.xxhash64("vector").alias("point"))).alias("queries"))
    )
    # a block of queries meets every shard with vectors of its size
    n_shards = index.groupBy("size").agg(F.max("shard").alias("last_shard"))
    pairs = blocks.join(F.broadcast(n_shards), "size").withColumn("shard", F.explode(F.sequence(F.lit(0), "last_shard"))).join(index, ["size", "shard"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                column = lambda name: batch.column(name)[i]
                size = column("size").as_py() // 8
                asked = column("queries").values
                names = asked.field("id").to_numpy()
                points = np.frombuffer(b"".join(asked.field("vector").to_pylist())).reshape(-1, size)
                shard = np.frombuffer(column("vectors").as_buffer()).reshape(-1, size)
                levels = [np.frombuffer(links, np.int32).reshape(-1, ROW) for links in column("levels").as_py()]
                ids, copies = (np.frombuffer(column(name).as_buffer(), np.int64) for name in ("ids", "copies"))
                for query, found, score in _best_rows(names, points, shard, levels, ids, copies, k, width):
                    yield pa.RecordBatch.from_arrays([pa.array(names[query]), asked.field("point").take(query), pa.array(found), pa.array(score)],
                                                     ["query_id", "point", "id", "score"])

    found = pairs.select("size", "queries", "vectors", "ids", "copies", "levels").mapInArrow(find, "query_id bigint, point bigint, id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id", "point").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
