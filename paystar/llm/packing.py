"""Packing of tokenised documents into sequences of equal length, similar documents side by side.

Every token id has a fixed random direction in a few dimensions, and a document lies at the sum
of its tokens' directions, scaled to its length. The cells of this space are visited in the
order of a Hilbert curve, on which neighbours stay near. Documents are laid end to end in that order
and cut every ``length`` tokens, so only the last sequence has room left.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystar.llm.encoding import word_encoder
from paystar.llm.tasks import as_texts, map_batches, read_file_bytes, staged

_DIMENSIONS, _BITS = 3, 16


@lru_cache(maxsize=1)
def _directions() -> np.ndarray:
    return np.random.default_rng(30).normal(size=(1 << 16, _DIMENSIONS)).astype(np.float32)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of cells given as unsigned coordinates of ``bits`` bits, one row each.

    This is Skilling's transform ("Programming the Hilbert curve", 2004) on whole arrays.
    """
    x = [c.astype(np.int64) for c in cells.T]
    for level in range(bits - 1, 0, -1):
        q, low = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            swap = np.where(x[i] & q, 0, (x[0] ^ x[i]) & low)
            x[0] = x[0] ^ np.where(x[i] & q, low, swap)
            if i:
                x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    fix = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        fix ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for c in x:
            key = key << 1 | (c ^ fix) >> level & 1
    return key


def _cell(ids: np.ndarray) -> np.ndarray:
    total = np.zeros(_DIMENSIONS, np.float64)
    for start in range(0, len(ids), 1 << 20):
        total += _directions()[ids[start : start + (1 << 20)] & 0xFFFF].sum(0, dtype=np.float64)
    # the common tokens' share grows with the length, the rest with its root
    place = total / max(1, len(ids)) ** 0.75
    return ((np.tanh(place / 2) + 1) / 2 * ((1 << _BITS) - 1)).astype(np.int64)


def _tokens(docs: DataFrame, tokenizer: bytes, end_id: int, at_once: int = 500) -> DataFrame:
    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = word_encoder(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        ids = []
        for start in range(0, batch.num_rows, at_once):
            ids += [i + end for i in encoder.encode(as_texts(batch.column(1).slice(start, at_once)))]
        arrays = [np.frombuffer(i, encoder.dtype) for i in ids]
        curve = hilbert_keys(np.array([_cell(a) for a in arrays]), _BITS)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(ids, pa.binary()), pa.array([len(a) for a in arrays], pa.int64()), pa.array(curve)],
            ["id", "ids", "n", "curve"])

    return map_batches(docs, encode, f"id {docs.schema['id'].dataType.simpleString()}, ids binary, n bigint, curve bigint", encodes=True)


def laid_end_to_end(sized: DataFrame, order: list[str], size: str) -> DataFrame:
    """``sized`` with ``before``: the sum of ``size`` over all rows that come earlier by ``order``.

    Rows are sorted into ranges, each range adds up its own rows, and only the ranges' totals
    are added up in one place.
    """
    ranged = staged(sized.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("range", F.spark_partition_id()), "ranges")
    earlier = lambda w: F.coalesce(F.sum(size).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = ranged.groupBy("range").agg(F.sum(size).alias(size)).select("range", earlier(Window.orderBy("range")).alias("start"))
    return ranged.withColumn("inner", earlier(Window.partitionBy("range").orderBy(*order))).join(totals, "range").withColumn(
        "before", F.col("start") + F.col("inner")).drop("range", "inner", "start")


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of documents with their place: (id, start, length, doc_tokens, sequence_id, offset, ids).

    Each document is its token ids followed by ``end_id``. A null text has only that id. ``start``
    counts the ids of the document before the piece, and ``offset`` those of the sequence. ``ids`` holds
    the piece's ids as little-endian unsigned 32-bit integers. Ids of documents may be null or repeat.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    tokens = staged(_tokens(source, read_file_bytes(docs.sparkSession, tokenizer_path), end_id)
                    .withColumn("row", F.monotonically_increasing_id()), "packing-tokens")
    placed = laid_end_to_end(tokens.select("row", "curve", "n"), ["curve", "row"], "n").select("row", "before")
    wide = word_encoder(read_file_bytes(docs.sparkSession, tokenizer_path)).dtype

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for i, (raw, before) in enumerate(zip(batch.column("ids").to_pylist(), batch.column("before").to_pylist())):
            ids, start = np.frombuffer(raw, wide).astype("<u4"), 0
            while start < len(ids):
                sequence, offset = divmod(before + start, length)
                piece = ids[start : start + length - offset]
                rows.append((i, start, len(piece), len(ids), sequence, offset, piece.tobytes()))
                start += len(piece)
        owner, *columns = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(owner)), *(pa.array(c, pa.int64()) for c in columns[:-1]), pa.array(columns[-1], pa.binary())],
            ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    id_type = tokens.schema["id"].dataType.simpleString()
    return map_batches(tokens.select("row", "id", "ids").join(placed, "row"), cut,
                       f"id {id_type}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary").withColumnRenamed("id", id_col)
