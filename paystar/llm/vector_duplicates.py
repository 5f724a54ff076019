"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

Rotations learned from a bounded sample turn vectors into balanced binary codes. Each table is
keyed by some of the code's bits, and vectors that agree in a table are compared by the cosine
of the original vectors. The number of bits grows with the number of vectors, so that unrelated
ones seldom meet. The number of tables follows from how often the bits of vectors at the least
wanted cosine agree, measured on the sample. Where that would take too many tables, each uses fewer
bits. Equal vectors are compared as one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.llm.tasks import map_batches, staged
from paystar.operators.graph import connected_components
from paystar.session import ship_package


@dataclass
class BinaryCodes:
    """Hyperplanes whose sides are a vector's bits, and how the bits divide into tables."""

    mean: np.ndarray
    planes: np.ndarray
    n_tables: int
    table_bits: int

    def keys(self, units: np.ndarray) -> np.ndarray:
        """One key for each vector (row) and table (column)."""
        bits = (units - self.mean) @ self.planes > 0
        grouped = bits[:, : self.n_tables * self.table_bits].reshape(len(units), self.n_tables, self.table_bits)
        return grouped @ (1 << np.arange(self.table_bits, dtype=np.int64))


def learn_rotation(centred: np.ndarray, rng: np.random.Generator, rounds: int = 30) -> np.ndarray:
    """An orthogonal rotation that brings vectors near the corners of a cube."""
    rotation = np.linalg.qr(rng.normal(size=(centred.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(centred @ rotation > 0, 1.0, -1.0).T @ centred)
        rotation = (left @ right).T
    return rotation


def learn_codes(sample: np.ndarray, n_vectors: int, least_cosine: float, recall: float = 0.995, seed: int = 7, most_tables: int = 400) -> BinaryCodes:
    """Codes for ``n_vectors`` vectors that find pairs at ``least_cosine`` with probability ``recall``.

    Fewer bits in each table mean larger buckets, but never lost pairs.
    """
    rng = np.random.default_rng(seed)
    mean = sample.mean(0)
    table_bits = min(32, max(8, math.ceil(math.log2(max(2, n_vectors))) + 3))
    rotation = learn_rotation(sample - mean, rng)
    aside = rng.normal(size=sample.shape)
    aside -= (aside * sample).sum(1, keepdims=True) * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    moved = least_cosine * sample + math.sqrt(1 - least_cosine**2) * aside
    agree = (((sample - mean) @ rotation > 0) == ((moved - mean) @ rotation > 0)).mean(1)
    # a table misses a pair unless all its bits agree
    missed = lambda tables: np.mean((1 - agree**table_bits) ** tables)
    while table_bits > 1 and missed(most_tables) > 1 - recall:
        table_bits -= 1
    n_tables = next((t for t in range(1, most_tables) if missed(t) <= 1 - recall), most_tables)
    n_rotations = -(-n_tables * table_bits // sample.shape[1])
    planes = np.hstack([rotation] + [learn_rotation(sample - mean, rng) for _ in range(n_rotations - 1)])
    return BinaryCodes(mean, planes, n_tables, table_bits)


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """(id, unit): vectors scaled to length 1 as binary doubles; null where a vector can't be compared."""

    def scale(batch: pa.RecordBatch) -> pa.RecordBatch:
        units = []
        for v in batch.column(1):
            x = np.zeros(0) if not v.is_valid else v.values.cast(pa.float64()).to_numpy(zero_copy_only=False)
            size = np.linalg.norm(x / (np.abs(x).max() or 1)) * np.abs(x).max() if len(x) and np.isfinite(x).all() else 0
            units.append((x / size).tobytes() if size else None)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(units, pa.binary())], ["id", "unit"])

    return map_batches(vectors, scale, "id bigint, unit binary")


def links_in_bucket(units: np.ndarray, keys: np.ndarray, copies: np.ndarray, table: int, least_cosine: float,
                    sides: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(links, component) of each vector among those that share a key of ``table``.

    Pairs that share a key of an earlier table are counted there. Where ``sides`` is given, only
    pairs from different sides count.
    """
    linked = units @ units.T >= least_cosine
    np.fill_diagonal(linked, False)
    for earlier in range(table if linked.any() else 0):
        linked &= keys[:, earlier, None] != keys[None, :, earlier]
    if sides is not None:
        linked &= sides[:, None] != sides[None, :]
    component = np.arange(len(units))
    while True:
        least = np.minimum(component, np.where(linked, component[None, :], len(units)).min(1))
        if (least == component).all():
            return linked @ copies, component
        component = least


def _bucket_links(members: DataFrame, codes: BinaryCodes, least_cosine: float) -> DataFrame:
    """(u, v, n): a vector, the first of its component within a bucket, and its links there.

    Rows arrive sorted by bucket. A bucket holds a bounded number of vectors.
    """
    group = ["table", "key", "p", "q"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            done, rest = split(table.combine_chunks())
            if done is not None:
                yield done
        if rest is not None and rest.num_rows:
            yield resolve(rest, bounds(rest))

    def bounds(table: pa.Table) -> np.ndarray:
        columns = np.stack([table.column(c).to_numpy().astype(np.int64) for c in group])
        return np.concatenate([[0], np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(0)) + 1, [table.num_rows]])

    def split(table: pa.Table):
        at = bounds(table)
        return (None, table) if len(at) < 3 else (resolve(table.slice(0, at[-2]), at[:-1]), table.slice(at[-2]))

    def resolve(table: pa.Table, at: np.ndarray) -> pa.RecordBatch:
        vertex, copies, tables, p, q, block = (table.column(c).to_numpy() for c in ("vertex", "copies", "table", "p", "q", "block"))
        units = np.frombuffer(b"".join(table.column("unit").to_pylist())).reshape(table.num_rows, -1)
        out = []
        for a, b in zip(at[:-1], at[1:]):
            if b - a > 1:
                n, component = links_in_bucket(units[a:b], codes.keys(units[a:b]), copies[a:b], int(tables[a]), least_cosine,
                                               block[a:b] if p[a] != q[a] else None)
                hit = np.flatnonzero(n)
                out.append((vertex[a:b][hit], vertex[a:b][component[hit]], n[hit]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["u", "v", "n"])

    return members.repartition(*group).sortWithinPartitions(*group).mapInArrow(link, "u bigint, v bigint, n bigint")


def _links(distinct: DataFrame, n_vectors: int, n_components: int, least_cosine: float, sample_size: int, block_size: int) -> DataFrame:
    """(u, v, n) as in ``_bucket_links``, for ``n_vectors`` different vectors of ``n_components`` each."""
    if n_vectors <= block_size:  # one bucket for all, as so few can be compared at once
        codes = BinaryCodes(np.zeros(n_components), np.zeros((n_components, 0)), 1, 0)
    else:
        sample = distinct.orderBy(F.xxhash64("unit"), "vertex").limit(sample_size).select("unit").collect()
        codes = learn_codes(np.stack([np.frombuffer(r["unit"]) for r in sample]), n_vectors, least_cosine)

    def keyed(batch: pa.RecordBatch) -> pa.RecordBatch:
        units = np.frombuffer(b"".join(batch.column(1).to_pylist())).reshape(batch.num_rows, -1)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(codes.keys(units)), pa.list_(pa.int64()))], ["vertex", "keys"])

    keys = map_batches(distinct.select("vertex", "unit"), keyed, "vertex bigint, keys array<bigint>").select("vertex", F.posexplode("keys").alias("table", "key"))
    shared = keys.groupBy("table", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    n_blocks = F.ceil(F.col("n") / block_size).cast("int")
    block = F.pmod(F.xxhash64("vertex"), F.col("n_blocks")).cast("int")
    pair = F.explode(F.transform(F.sequence(F.lit(0), F.col("n_blocks") - 1), lambda o: F.struct(F.least(o, "block").alias("p"), F.greatest(o, "block").alias("q"))))
    members = (
        keys.join(shared, ["table", "key"]).withColumn("n_blocks", n_blocks).withColumn("block", block)
        .select("vertex", "table", "key", "block", pair.alias("pair")).select("vertex", "table", "key", "block", "pair.*").join(distinct, "vertex")
    )
    return staged(_bucket_links(members, codes, least_cosine), "vector-links")


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least_cosine: float = 0.95,
                 sample_size: int = 5000, block_size: int = 2000) -> DataFrame:
    """(id, n_links, component_id, kept): one row per vector, linked with those at ``least_cosine`` or more.

    ``component_id`` is the smallest id reachable by links, and ``kept`` tells whether it is the row's
    own. Cosines are computed in double precision. Null and zero vectors, and those with null or
    non-finite components, link with nothing. Vectors link with those of their own length, and each length
    has its codes, fitted on ``sample_size`` different vectors. A bucket of more than ``block_size`` vectors
    is compared block by block. Rows with a null id are kept without links.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = staged(_unit_vectors(vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"))), "vector-units")
    distinct = staged(rows.where("id is not null and unit is not null").groupBy("unit").agg(F.min("id").alias("vertex"), F.count(F.lit(1)).alias("copies")),
                      "vector-distinct")
    none = F.lit(0).cast("bigint")
    found = spark.createDataFrame([], "u bigint, v bigint, n bigint")
    for length in distinct.groupBy(F.length("unit").alias("size")).count().where("count > 1").orderBy("size").collect():
        found = found.union(_links(distinct.where(F.length("unit") == length["size"]), length["count"], length["size"] // 8, least_cosine, sample_size, block_size))
    links = found.groupBy(F.col("u").alias("vertex")).agg(F.sum("n").alias("n"))
    component = connected_components(distinct.select("vertex").distinct(), found.select("u", "v"))
    by_unit = distinct.join(links, "vertex", "left").join(component, "vertex").select(
        "unit", (F.coalesce("n", none) + F.col("copies") - 1).alias("n_links"), "component_id")
    own = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return rows.join(by_unit, "unit", "left").select(
        F.col("id").alias(id_col), F.when(F.col("id").isNull(), none).otherwise(F.coalesce("n_links", none)).alias("n_links"),
        own.alias("component_id"), F.coalesce(own == F.col("id"), F.lit(True)).alias("kept"))
