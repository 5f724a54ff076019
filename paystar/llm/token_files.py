"""Token ids stored compactly with a range asymmetric numeral system (rANS).

One table of id frequencies, counted over the whole corpus, serves all blocks. A block codes the ids
of some whole documents in interleaved lanes, which array operations code side by side. It keeps
all lanes' states at regular checkpoints, so that decoding can start inside it, and a checksum of its ids.

Blocks are rows of a Parquet table: Spark commits them as a whole, reads them in parallel and
writes them again if an executor is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.llm.encoding import word_encoder
from paystar.llm.tasks import as_texts, read_file_bytes, staged
from paystar.session import join_path, ship_package

_SCALE_BITS = 20
_LANES = 1024
_CHECKPOINT_STEPS = 256
_LOW = np.uint64(1 << 32)


class RangeCoder:
    """Codes ids with fixed frequencies, scaled to a sum of 2^20; every id of the vocabulary has some."""

    def __init__(self, counts: np.ndarray):
        total, slots = max(1, int(counts.sum())), (1 << _SCALE_BITS) - len(counts)
        frequency = 1 + (counts.astype(np.float64) / total * slots).astype(np.int64)
        frequency[np.argmax(frequency)] += (1 << _SCALE_BITS) - frequency.sum()
        self.frequency = frequency.astype(np.uint64)
        self.begin = (np.cumsum(frequency) - frequency).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(counts), dtype=np.uint32), frequency)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes, list[int]]:
        """(words, states, positions): the stream and, for each checkpoint, all lanes' states and the place in the stream."""
        steps = -(-len(ids) // _LANES)
        state = np.full(_LANES, _LOW, np.uint64)
        words, states, written, n_words = [], [], [], 0
        for step in range(steps - 1, -1, -1):
            row = ids[step * _LANES : (step + 1) * _LANES]
            f, x = self.frequency[row], state[: len(row)]
            full = x >= f << np.uint64(64 - _SCALE_BITS)
            words.append(x[full].astype("<u4"))
            n_words += len(words[-1])
            x = np.where(full, x >> np.uint64(32), x)
            quotient = x // f
            state[: len(row)] = (quotient << np.uint64(_SCALE_BITS)) + (x - quotient * f) + self.begin[row]
            if step % _CHECKPOINT_STEPS == 0:
                states.append(state.copy())
                written.append(n_words)
        stream = np.concatenate(words[::-1]) if words else np.zeros(0, "<u4")
        return stream.tobytes(), b"".join(s.astype("<u8").tobytes() for s in states[::-1]), [len(stream) - w for w in written[::-1]]

    def decode(self, words: bytes, states: bytes, positions: list[int], n: int, checkpoint: int = 0) -> np.ndarray:
        """The ids from a checkpoint to the end; ``n`` is the number of ids in the whole block."""
        stream, at = np.frombuffer(words, "<u4"), positions[checkpoint] if positions else 0
        state = np.frombuffer(states, "<u8").reshape(-1, _LANES)[checkpoint].astype(np.uint64) if n else None
        first = checkpoint * _CHECKPOINT_STEPS * _LANES
        out = np.zeros(max(0, n - first), np.uint32)
        for start in range(0, len(out), _LANES):
            x = state[: min(_LANES, len(out) - start)]
            slot = x & np.uint64((1 << _SCALE_BITS) - 1)
            ids = self.symbol[slot]
            out[start : start + len(x)] = ids
            x = self.frequency[ids] * (x >> np.uint64(_SCALE_BITS)) + slot - self.begin[ids]
            short = np.flatnonzero(x < _LOW)
            x[short] = x[short] << np.uint64(32) | stream[at : at + len(short)]
            at += len(short)
            state[: len(x)] = x
        return out


@lru_cache(maxsize=2)
def _coder(counts: bytes) -> RangeCoder:
    """One coder for each frequency table and Python process."""
    return RangeCoder(np.frombuffer(counts, np.int64))


def _tokens(docs: DataFrame, tokenizer: bytes, end_id: int, n_ids: int, at_once: int = 500) -> DataFrame:
    """(id, ids, counts): the ids of every document, and a row for each task with how often it met each id."""
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total, names = word_encoder(tokenizer), np.zeros(n_ids, np.int64), None
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            names = batch.column(0).slice(0, 0)
            ids = []
            for start in range(0, batch.num_rows, at_once):
                part = [i + end for i in encoder.encode(as_texts(batch.column(1).slice(start, at_once)))]
                total += np.bincount(np.frombuffer(b"".join(part), encoder.dtype), minlength=n_ids)
                ids += part
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.nulls(len(ids), pa.binary())], ["id", "ids", "counts"])
        if names is not None:
            yield pa.RecordBatch.from_arrays([pa.nulls(1, names.type), pa.nulls(1, pa.binary()), pa.array([total.tobytes()])], ["id", "ids", "counts"])

    return docs.mapInArrow(encode, f"id {docs.schema['id'].dataType.simpleString()}, ids binary, counts binary")


def _counts(tokens: DataFrame, n_ids: int) -> np.ndarray:
    """How often each id occurs in all documents; a task sends one number for each id at most."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_ids, np.int64)
        for batch in batches:
            for counts in batch.column(0):
                total += np.frombuffer(counts.as_buffer(), np.int64)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])], ["id", "n"])

    counts = np.zeros(n_ids, np.int64)
    for row in tokens.where("counts is not null").select("counts").mapInArrow(add, "id int, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    return counts


_BLOCK = "range int, ids_before bigint, n_tokens bigint, doc_ids array<{id}>, doc_tokens array<bigint>, words binary, states binary, positions array<bigint>, checksum bigint"


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = 0, block_tokens: int = 1 << 20) -> None:
    """Write the ids of all texts to ``path`` in ascending order of ``id_col``, null ids first.

    Each document is its token ids and then ``end_id``; a null text has only that one. Blocks hold
    whole documents and close at ``block_tokens`` ids. The folder gets two tables, ``blocks`` and ``frequencies``.
    """
    spark = docs.sparkSession
    tokenizer = read_file_bytes(spark, tokenizer_path)
    ship_package(spark)
    encoder = word_encoder(tokenizer)
    dtype, n_ids = encoder.dtype, max(encoder.vocabulary_size, end_id + 1)
    tokens = staged(_tokens(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), tokenizer, end_id, n_ids), "file-tokens")
    counts = _counts(tokens, n_ids).tobytes()
    id_type = tokens.schema["id"].dataType.simpleString()
    schema = _BLOCK.format(id=id_type)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, names, parts, size, before = _coder(counts), [], [], 0, 0

        def block(part: int) -> pa.RecordBatch:
            ids = np.concatenate(parts)
            words, states, positions = coder.encode(ids)
            values = [part, before, len(ids), names, [len(p) for p in parts], words, states, positions, crc32(ids.astype("<u4").tobytes())]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], columns)

        part = 0
        for batch in batches:
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(batch.column("id").type), pa.list_(pa.int64()),
                     pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.int64()]
            for part, name, ids in zip(*(batch.column(c).to_pylist() for c in ("range", "id", "ids"))):
                names.append(name)
                parts.append(np.frombuffer(ids, dtype))
                size += len(parts[-1])
                if size >= block_tokens:
                    yield block(part)
                    names, parts, before, size = [], [], before + size, 0
        if parts:
            yield block(part)

    columns = [c.split(" ")[0] for c in schema.split(", ")]
    ordered = tokens.where("ids is not null").select("id", "ids").repartitionByRange("id").sortWithinPartitions("id").withColumn("range", F.spark_partition_id())
    ordered.mapInArrow(encode, schema).write.parquet(join_path(path, "blocks"))
    spark.createDataFrame([(bytearray(counts),)], "counts binary").coalesce(1).write.parquet(join_path(path, "frequencies"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, n_tokens, ids) of every document in the files at ``path``.

    ``start`` counts the ids of all documents before it. ``ids`` holds little-endian unsigned 32-bit
    integers. A block whose ids don't match its checksum fails the job.
    """
    ship_package(spark)
    counts = bytes(spark.read.parquet(join_path(path, "frequencies")).first()["counts"])
    blocks = spark.read.parquet(join_path(path, "blocks"))
    totals = blocks.groupBy("range").agg(F.sum("n_tokens").alias("n")).select(
        "range", F.coalesce(F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("range_start"))
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names if c != "doc_ids"}
                ids = _coder(counts).decode(row["words"], row["states"], row["positions"], row["n_tokens"]).astype("<u4")
                if crc32(ids.tobytes()) != row["checksum"]:
                    raise ValueError("a block of token ids doesn't match its checksum")
                sizes = np.array(row["doc_tokens"])
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[i].values, pa.array(ends - sizes + row["ids_before"] + row["range_start"]), pa.array(sizes),
                     pa.array([ids[e - n : e].tobytes() for e, n in zip(ends, sizes)], pa.binary())], ["id", "start", "n_tokens", "ids"])

    return blocks.join(F.broadcast(totals), "range").mapInArrow(decode, f"id {id_type}, start bigint, n_tokens bigint, ids binary")
