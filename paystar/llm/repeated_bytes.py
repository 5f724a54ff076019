"""Removal of long byte strings that occur more than once in a corpus.

A byte goes when a string of ``width`` bytes that covers it also starts somewhere else. To find
such strings without handling every position, each window of ``width`` bytes picks the
``gram`` bytes with the lowest hash inside it. Equal windows pick the same gram at the same
distance. Neighbouring windows mostly share their gram and form one segment:

1. Grams that occur once are dropped. If all segments around a gram are equal, they repeat as
   a whole.
2. The other distinct segments are compared around their gram. Suffixes that start at the gram,
   and the reversed text before it, are each sorted by a merge sort. It compares two suffixes
   through their longest common extension, found by binary search over prefix hashes.
   Neighbours in both orders tell which windows are equal, and bytes confirm the hashes.
3. Each text is cut with the windows found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.llm.tasks import as_bytes, map_batches, staged
from paystar.llm.text_hash import mix, prefix_hashes, range_hashes
from paystar.session import ship_package

_SLICE = 1 << 20
_RUNS = "gram bigint, segment bigint, row bigint, start bigint, windows int, lead int"


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
    padded[:n] = values
    grid = padded.reshape(-1, width)
    after = np.minimum.accumulate(grid, 1).ravel()
    before = np.minimum.accumulate(grid[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(before[: n - width + 1], after[width - 1 : n])


def segments(data: np.ndarray, ends: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, ...]:
    """Segments of texts that lie back to back in ``data`` and end at ``ends``.

    Returns gram hash, segment hash, start of the first window, number of windows, and
    distance from that start to the gram.
    """
    if len(data) < width:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    prefix = prefix_hashes(data)
    at = np.arange(len(data) - gram + 1)
    grams = mix(range_hashes(prefix, at, at + gram))
    # the low half holds the place, so that ties go to the first gram in every equal window
    chosen = _sliding_least((grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64), width - gram + 1) & np.uint64(0xFFFFFFFF)
    inside = np.zeros(len(chosen) + width + 1, np.int64)
    np.add.at(inside, np.maximum(ends - width + 1, np.append(0, ends[:-1])), 1)
    np.add.at(inside, ends, -1)
    whole = np.cumsum(inside)[: len(chosen)] == 0
    change = np.append(True, (chosen[1:] != chosen[:-1]) | ~whole[:-1])
    first = np.flatnonzero(whole & change)
    last = np.flatnonzero(whole & np.append(change[1:] | ~whole[1:], True))
    place = chosen[first].astype(np.int64)
    shape = ((last - first) << 20 | (place - first)).astype(np.uint64)
    content = mix(mix(range_hashes(prefix, first, last + width)) + mix(shape + np.uint64(1)))
    return grams[place].view(np.int64), content.view(np.int64), first, last - first + 1, place - first


def _runs(rows: DataFrame, width: int, gram: int) -> DataFrame:
    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = batch.column(0).to_numpy()
        out, parts, owner, shift, size = [], [], [], [], 0

        def flush() -> None:
            nonlocal parts, owner, shift, size
            if parts:
                ends = np.cumsum([len(p) for p in parts])
                found = segments(np.frombuffer(b"".join(parts), np.uint8), ends, width, gram)
                text = np.searchsorted(ends, found[2], side="right")
                begin = np.append(0, ends[:-1])[text]
                out.append((found[0], found[1], keys[np.array(owner)[text]], found[2] - begin + np.array(shift)[text], found[3], found[4]))
            parts, owner, shift, size = [], [], [], 0

        for i, text in enumerate(as_bytes(batch.column(1))):
            for start in range(0, max(1, len(text) - width + 1), _SLICE):
                part = text[start : start + _SLICE + width - 1]
                if len(part) >= width:
                    parts.append(part)
                    owner.append(i)
                    shift.append(start)
                    size += len(part)
                    if size >= _SLICE:
                        flush()
        flush()
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 6
        types = [pa.int64()] * 4 + [pa.int32()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c.astype(t.to_pandas_dtype()), t) for c, t in zip(columns, types)],
                                          ["gram", "segment", "row", "start", "windows", "lead"])

    return map_batches(rows.select("row", "text"), cut, _RUNS)


class SuffixOrder:
    """Sorts suffixes by group and then by text, comparing through hashes of prefixes."""

    def __init__(self, data: np.ndarray, group: np.ndarray, start: np.ndarray, length: np.ndarray):
        self.data, self.group, self.start, self.length = data, group, start, length
        self.prefix = prefix_hashes(data)
        order = np.argsort(group, kind="stable")
        run = 1
        while run < len(order):
            order = self._merged(order, run)
            run *= 2
        self.order = order
        self.common = self._common_with_next()

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common extension of suffixes ``a`` and ``b``, by binary search."""
        low = np.zeros(len(a), np.int64)
        high = np.minimum(self.length[a], self.length[b])
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = range_hashes(self.prefix, self.start[a], self.start[a] + middle) == range_hashes(self.prefix, self.start[b], self.start[b] + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def _before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` sorts before ``b``; equal ones go by their number."""
        common = self.extension(a, b)
        ended = common == np.minimum(self.length[a], self.length[b])
        last = len(self.data) - 1
        x, y = self.data[np.minimum(self.start[a] + common, last)], self.data[np.minimum(self.start[b] + common, last)]
        by_text = np.where(ended, np.where(self.length[a] == self.length[b], a < b, self.length[a] < self.length[b]), x < y)
        return np.where(self.group[a] == self.group[b], by_text, self.group[a] < self.group[b])

    def _merged(self, order: np.ndarray, run: int) -> np.ndarray:
        """Merge neighbouring sorted runs: an item's place is its rank in both of them."""
        n = len(order)
        at = np.arange(n)
        block = at // run
        other = (block ^ 1) * run
        low, high = np.minimum(other, n), np.minimum(other + run, n)
        begin = low.copy()
        while (low < high).any():
            active = np.flatnonzero(low < high)
            middle = (low[active] + high[active]) // 2
            less = self._before(order[middle], order[active])
            low[active] = np.where(less, middle + 1, low[active])
            high[active] = np.where(less, high[active], middle)
        out = np.empty_like(order)
        out[block // 2 * 2 * run + at % run + low - begin] = order
        return out

    def _common_with_next(self) -> np.ndarray:
        """Common extension of each suffix with the one before it in order; -1 across groups."""
        a, b = self.order[:-1], self.order[1:]
        common = self.extension(a, b)
        raw = self.data.tobytes()
        for k in np.flatnonzero((common > 0) & (self.group[a] == self.group[b])):
            x, y, n = int(self.start[a[k]]), int(self.start[b[k]]), int(common[k])
            if raw[x : x + n] != raw[y : y + n]:
                raise HashCollision
        return np.append(-1, np.where(self.group[a] == self.group[b], common, -1))


class HashCollision(Exception):
    """Two different strings had equal hashes."""


def repeated_windows(group: np.ndarray, texts: list[bytes], windows: np.ndarray, lead: np.ndarray, copies: np.ndarray, width: int) -> list[np.ndarray]:
    """For each segment, which of its windows also occur elsewhere among its group or its own copies."""
    n = len(texts)
    length = np.array([len(t) for t in texts])
    end = np.cumsum(length)
    data = np.frombuffer(b"".join(texts), np.uint8)
    try:
        after = SuffixOrder(data, group, end - length + lead, length - lead)
        before = SuffixOrder(data[::-1].copy(), group, len(data) - (end - length + lead), lead)
    except HashCollision:
        return _repeated_by_content(group, texts, windows, lead, copies, width)
    out = [np.zeros(w, bool) for w in windows]
    for distance in range(int((lead - windows + 1).min()), int(lead.max()) + 1):
        here = np.flatnonzero((distance <= lead) & (distance > lead - windows))
        if not len(here):
            continue
        classes = np.zeros((2, n), np.int64)
        for k, (side, least) in enumerate(((after, width - distance), (before, distance))):
            # at distance 0 nothing lies before the gram, and only the group counts
            classes[k, side.order] = np.cumsum(side.common < least)
        _, which = np.unique(classes[0, here] * (n + 1) + classes[1, here], return_inverse=True)
        repeated = np.bincount(which, copies[here])[which] > 1
        for i in here[repeated]:
            out[i][lead[i] - distance] = True
    return out


def _repeated_by_content(group, texts, windows, lead, copies, width) -> list[np.ndarray]:
    """The same result from the windows' own bytes."""
    seen: dict[tuple[int, bytes], int] = {}
    for t, w, c in zip(texts, windows, copies):
        for k in range(w):
            seen[t[k : k + width]] = seen.get(t[k : k + width], 0) + int(c)
    return [np.array([seen[t[k : k + width]] > 1 for k in range(w)], bool) for t, w in zip(texts, windows)]


_FOUND = "gram bigint, segment bigint, first int, last int"


def _intervals(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1


def _compared(pieces: DataFrame, width: int, at_once: int = 4000) -> DataFrame:
    """Repeated windows of segments that arrive sorted by gram."""

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def settle(table: pa.Table) -> pa.RecordBatch:
            gram, segment = table.column("gram").to_numpy(), table.column("segment").to_numpy()
            _, group = np.unique(gram, return_inverse=True)
            masks = repeated_windows(group, as_bytes(table.column("content")), table.column("windows").to_numpy().astype(np.int64),
                                     table.column("lead").to_numpy().astype(np.int64), table.column("copies").to_numpy(), width)
            spans = [_intervals(m) for m in masks]
            times = [len(s[0]) for s in spans]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(gram, times)), pa.array(np.repeat(segment, times)),
                 *(pa.array(np.concatenate([s[k] for s in spans]).astype(np.int32)) for k in (0, 1))],
                ["gram", "segment", "first", "last"])

        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                held.append(batch.slice(start, at_once))
                table = pa.Table.from_batches(held).combine_chunks()
                gram = table.column("gram").to_numpy()
                # the last gram may go on in the next batch
                cut = int(np.searchsorted(gram, gram[-1]))
                if cut >= at_once:
                    yield settle(table.slice(0, cut))
                    held = table.slice(cut).to_batches()
        if held:
            yield settle(pa.Table.from_batches(held))

    return pieces.mapInArrow(resolve, _FOUND)


def _counted(pieces: DataFrame, width: int) -> DataFrame:
    """Repeated windows of segments whose gram has too many of them for one task: windows are counted one by one."""

    def windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = [(g, s, k, hashlib.blake2b(t[k : k + width], digest_size=16).digest(), c)
               for g, s, t, n, c in zip(*(batch.column(x).to_pylist() for x in ("gram", "segment", "content", "windows", "copies")))
               for k in range(n)]
        types = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["gram", "segment", "first", "digest", "copies"])

    single = map_batches(pieces, windows, "gram bigint, segment bigint, first int, digest binary, copies bigint")
    often = single.groupBy("digest").agg(F.sum("copies").alias("n")).where("n > 1").select("digest")
    return single.join(often, "digest").select("gram", "segment", "first", F.col("first").alias("last"))


def _cut(rows: DataFrame, id_type: str, width: int) -> DataFrame:
    """Take the windows in ``spans`` out of each text."""

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, removed, count, kept = [], [], [], []
        for text, spans in zip(as_bytes(batch.column("text")), batch.column("spans").to_pylist()):
            rest, done, n, gone = [], 0, 0, 0
            for span in sorted((s["first"], s["last"] + width) for s in spans or ()):
                if span[0] > done or not n:
                    n += 1
                    rest.append(text[done : span[0]])
                    gone += span[1] - span[0]
                else:
                    gone += max(0, span[1] - done)
                done = max(done, span[1])
            rest.append(text[done:])
            sizes.append(len(text))
            removed.append(gone)
            count.append(n)
            kept.append(b"".join(rest))
        return pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, count)), pa.array(kept, pa.binary())],
                                          ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return map_batches(rows.select("id", "text", "spans"), cut, f"id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 400, gram: int = 240,
                          most_segments: int = 20_000) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept): each text's UTF-8 bytes without those that repeat.

    A byte is removed when a string of ``width`` bytes covering it also starts anywhere else, in the
    same text or another. Strings are judged on the input, and none crosses texts. ``n_spans`` counts
    the maximal removed runs. ``kept`` is binary, as a cut can fall inside a character. Null
    texts are empty. Rows may repeat or lack an id. A gram with more than ``most_segments`` different
    segments is not compared in one task; its windows are counted across tasks, with the same result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.xxhash64(id_col, text_col).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    runs = staged(_runs(rows, width, gram), "repeats-runs")
    # read back from files, a join with it can split a gram that many rows share
    often = staged(runs.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.min("segment").alias("a"), F.max("segment").alias("b")).where("n > 1"),
                   "repeats-grams")
    shared = staged(runs.join(often, "gram").select(runs["*"], (F.col("a") != F.col("b")).alias("mixed")), "repeats-shared")
    whole = shared.where("not mixed").select("row", F.col("start").alias("first"), (F.col("start") + F.col("windows") - 1).alias("last"))
    mixed = shared.where("mixed")
    distinct = staged(
        mixed.groupBy("gram", "segment").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "start", "windows", "lead")).alias("p"))
        .select("gram", "segment", "copies", "p.*"), "repeats-distinct")
    crowded = distinct.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most_segments).select("gram", F.lit(True).alias("crowded"))

    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for text, places in zip(as_bytes(batch.column("text")), batch.column("places").to_pylist()):
            out += [(p["gram"], p["segment"], p["copies"], p["windows"], p["lead"], text[p["start"] : p["start"] + p["windows"] + width - 1]) for p in places]
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                          ["gram", "segment", "copies", "windows", "lead", "content"])

    places = distinct.groupBy("row").agg(F.collect_list(F.struct("gram", "segment", "copies", "start", "windows", "lead")).alias("places"))
    pieces = staged(map_batches(rows.join(places, "row"), extract, "gram bigint, segment bigint, copies bigint, windows int, lead int, content binary")
                    .join(crowded, "gram", "left"), "repeats-pieces")
    ship_package(docs.sparkSession)
    found = _compared(pieces.where("crowded is null").drop("crowded").repartition("gram").sortWithinPartitions("gram", "segment"), width)
    if not crowded.isEmpty():
        found = found.union(_counted(pieces.where("crowded").drop("crowded"), width))
    partly = mixed.join(found, ["gram", "segment"]).select("row", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))
    spans = whole.union(partly).groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    return _cut(rows.join(spans, "row", "left"), id_type, width).withColumnRenamed("id", id_col)
