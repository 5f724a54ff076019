"""Texts rearranged for learning to fill in a missing middle, and the way back.

A text is cut into prefix, middle and suffix between words, and the middle moves to the end. Marks tell
the parts apart. All texts of a block are moved at once: the cuts say by how much each part is displaced, a
running sum gives every byte its displacement, and one scatter writes the outputs. Restoring gathers the
bytes from the same places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystar.session import ship_package

MARKS = ("<P>", "<S>", "<M>")
_BLOCK_BYTES = 4 << 20
_BYTES_AT_ONCE = 1 << 20
_FORMS = np.array(["plain", "psm", "spm"])


def _blocks(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with a bounded number of bytes; a longer text comes alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy().astype(np.int64))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + _BLOCK_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and the place where each text begins; the last place is the end. Null is empty."""
    flat = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, places, data = flat.buffers()
    places = np.frombuffer(places, np.int64)[flat.offset : flat.offset + len(flat) + 1] if len(flat) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[places[0] : places[-1]], places - places[0]


def _as_texts(data: np.ndarray, places: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(places) - 1, buffers).cast(pa.string())


def _displaced(starts: np.ndarray, displacement: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """For ``size`` bytes, part by part: which bytes, and their places on the other side.

    Each stretch begins at one of the ascending ``starts`` and is moved by its own displacement.
    """
    jumps = np.diff(displacement, prepend=0)
    so_far = 0
    for first in range(0, size, _BYTES_AT_ONCE):
        last = min(size, first + _BYTES_AT_ONCE)
        a, b = np.searchsorted(starts, (first, last))
        change = np.zeros(last - first, np.int64)
        np.add.at(change, starts[a:b] - first, jumps[a:b])
        change[0] += so_far
        moved = np.cumsum(change)
        so_far = moved[-1]
        yield slice(first, last), moved + np.arange(first, last)


def _layout(form: np.ndarray, parts: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(places, parts, marks): where outputs begin, and where each one's three parts and three marks lie.

    ``form`` is a place in ``_FORMS``. ``parts`` has a row with the sizes of prefix, middle and suffix for each text.
    """
    prefix, middle, suffix = parts.T
    used = np.where(form[:, None] > 0, marks, 0)
    places = np.concatenate([[0], np.cumsum(parts.sum(1) + used.sum(1))])
    begin, p, s = places[:-1], used[:, 0], used[:, 1]
    first = form == 2  # the suffix comes first
    prefix_mark = begin + np.where(first, s + suffix, 0)
    suffix_mark = begin + np.where(first, 0, p + prefix)
    middle_mark = begin + p + s + prefix + suffix
    plain = form == 0
    at = np.stack([prefix_mark + p, np.where(plain, begin + prefix, middle_mark + used[:, 2]), np.where(plain, begin + prefix + middle, suffix_mark + s)], 1)
    return places, at, np.stack([prefix_mark, suffix_mark, middle_mark], 1)


def _part_starts(places: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Where prefix, middle and suffix of each text begin, when texts lie in a row."""
    return places[:-1, None] + np.cumsum(parts, axis=1) - parts


def _characters(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Code points in each stretch of UTF-8 bytes; the stretches cover the data in order."""
    out, some = np.zeros(sizes.shape, np.int64), sizes > 0
    if some.any():
        out[some] = np.add.reduceat((data & 0xC0) != 0x80, starts[some], dtype=np.int64)
    return out


def rearrange(texts: pa.Array, draws: np.ndarray, allowed: np.ndarray, marks: tuple[str, str, str], rate: int, suffix_first: int) -> dict[str, pa.Array]:
    """Units, form, sizes and output of each text; ``draws`` has four numbers for each, ``allowed`` says which ones may be moved."""
    data, places = _bytes_of(texts)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = space[1:] & ~space[:-1]  # a unit begins with the white space before its word
    begins[places[:-1]] = True
    begins = np.flatnonzero(begins[:-1])
    before = np.searchsorted(begins, places)
    n = np.diff(before)
    ends = np.append(begins, len(data))
    picks = np.sort(draws[:, :2] % (n[:, None] + 1), axis=1)
    cuts = np.where(picks == n[:, None], places[1:, None], ends[np.minimum(before[:-1, None] + picks, len(begins))])
    form = np.where((n == 0) | ~allowed | (draws[:, 2] % 100 >= rate), 0, np.where(draws[:, 3] % 100 < suffix_first, 2, 1))
    parts = np.diff(np.column_stack([places[:-1], cuts, places[1:]]), axis=1)
    starts = _part_starts(places, parts)
    out_places, at, mark_places = _layout(form, parts, np.array([len(m.encode()) for m in marks]))
    out = np.zeros(out_places[-1], np.uint8)
    for part, target in _displaced(starts.ravel(), (at - starts).ravel(), len(data)):
        out[target] = data[part]
    for mark, where in zip(marks, mark_places[form > 0].T):
        symbol = np.frombuffer(mark.encode(), np.uint8)
        out[where[:, None] + np.arange(len(symbol))] = symbol
    characters = _characters(data, starts.ravel(), parts.ravel()).reshape(-1, 3)
    plain = form == 0
    return {"n": pa.array(n), "form": pa.array(_FORMS[form]), "prefix_chars": pa.array(characters[:, 0], mask=plain),
            "middle_chars": pa.array(characters[:, 1], mask=plain), "output": _as_texts(out, out_places)}


def put_back(outputs: pa.Array, forms: pa.Array, marks: tuple[str, str, str]) -> pa.Array:
    """The texts from which ``rearrange`` made these outputs."""
    data, out_places = _bytes_of(outputs)
    form = np.searchsorted(_FORMS, forms.to_numpy(zero_copy_only=False).astype(str))
    sizes = np.array([len(m.encode()) for m in marks])
    p, s, m = (pc.fill_null(pc.find_substring(outputs, mark), 0).to_numpy().astype(np.int64) for mark in marks)
    total = np.diff(out_places)
    first, plain = form == 2, form == 0
    prefix = np.where(first, m - p, s) - sizes[0]
    suffix = np.where(first, p, m - s) - sizes[1]
    middle = total - m - sizes[2]
    parts = np.where(plain[:, None], np.column_stack([total, np.zeros((len(total), 2), np.int64)]), np.column_stack([prefix, middle, suffix]))
    places = np.concatenate([[0], np.cumsum(parts.sum(1))])
    starts, at = _part_starts(places, parts), _layout(form, parts, sizes)[1]
    text = np.zeros(places[-1], np.uint8)
    for part, source in _displaced(starts.ravel(), (at - starts).ravel(), len(text)):
        text[part] = data[source]
    return _as_texts(text, places)


def _check_marks(marks: tuple[str, str, str]) -> None:
    """Marks must be found again in an output, whatever the texts around them hold."""
    for i, a in enumerate(marks):
        for j, b in enumerate(marks):
            longest = min(len(a), len(b)) - (i == j)
            if not a or i != j and a in b or any(a.endswith(b[:k]) for k in range(1, longest + 1)):
                raise ValueError("marks can't be empty, overlap or contain each other")


def _draws(id_col: str, seed: int) -> Column:
    """Four numbers below 2^32 that follow from a row's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    return F.array(*(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)))


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, rate: int = 50, suffix_first: int = 80,
                   marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """(id, n, form, prefix_chars, middle_chars, output): every text, with its middle moved to the end or as it was.

    ``n`` counts the units of the text: words with the white space before them, and white space at the end. Two cuts
    between units are drawn from ``seed`` and the id, so a repeated id has the same draws. ``rate`` percent of the texts are
    rearranged; of these, ``suffix_first`` percent have the form ``spm`` (suffix, prefix, middle), and the others ``psm``. All others are
    ``plain`` and have no sizes, and so are texts without characters and those that contain one of the ``marks`` of prefix, suffix and
    middle. A null text is empty, and a null id counts as an empty one. Other columns are left out.
    """
    _check_marks(marks)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), _draws(id_col, seed).alias("draws"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in _blocks(batch, "text")):
            texts = block.column("text")
            marked = np.zeros(block.num_rows, bool)
            for mark in marks:
                marked |= pc.fill_null(pc.match_substring(texts, mark), False).to_numpy(zero_copy_only=False)
            draws = block.column("draws").flatten().to_numpy().reshape(-1, 4)
            yield pa.RecordBatch.from_pydict({id_col: block.column("id")} | rearrange(texts, draws, ~marked, marks, rate, suffix_first))

    ship_package(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {id_type}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restore(made: DataFrame, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """``made`` with a further column ``restored``: the text before it was rearranged.

    Only the columns ``form`` and ``output`` are looked at. Where a column ``restored`` exists, the new one replaces it.
    """
    made = made.drop("restored")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in _blocks(batch, "output")):
            texts = put_back(block.column("output"), block.column("form"), marks)
            yield pa.RecordBatch.from_arrays([*block.columns, texts], [*block.schema.names, "restored"])

    ship_package(made.sparkSession)
    return made.mapInArrow(run, T.StructType([*made.schema.fields, T.StructField("restored", T.StringType())]))
