"""Documents ranked by how well their words match each of many queries.

The index holds, for each block of documents, the postings of all its terms as flat arrays. A query is answered
block by block. The postings of its rare terms are first summed into accumulators, term by term. These sums then
act as one more list, with an upper bound like any other, while the lists of its frequent terms are passed document by
document. Lists whose bounds together can't lift a document into the best ones don't propose documents: they are only
looked up for those that others propose. Arithmetic is exact, so the result is that of scoring every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystar.llm.tasks import as_bytes, map_batches, staged
from paystar.llm.text_hash import mix, prefix_hashes, range_hashes
from paystar.session import ship_package

_IN_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_HASHED_AT_ONCE = 1 << 20
_BLOCK_BYTES = 16 << 20
_BLOCK_TEXTS = 1 << 16
_SHORT = 256
_DOCS_AT_ONCE = 4096


def term_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text numbers, hashes) of all terms in order: runs of letters, digits and any characters beyond ASCII, A to Z as lower case."""
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    edge = np.diff(_IN_TERM[data].astype(np.int8), prepend=0)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    hashes = np.zeros(len(start), np.uint64)
    first = 0
    while first < len(start):
        last = max(first + 1, int(np.searchsorted(end, start[first] + _HASHED_AT_ONCE, side="right")))
        part = data[start[first] : end[last - 1]]
        prefix = prefix_hashes(np.where((part >= 65) & (part <= 90), part | np.uint8(32), part))
        hashes[first:last] = mix(range_hashes(prefix, start[first:last] - start[first], end[first:last] - start[first]))
        first = last
    return np.searchsorted(text_ends, start, side="right"), hashes


def _postings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(terms, sizes, docs, times, lengths): ascending terms with the sizes of their lists, the lists in a row, and all terms of each text."""
    doc, term = term_hashes(texts)
    lengths = np.bincount(doc, minlength=len(texts))
    order = np.argsort(term, kind="stable")
    doc, term = doc[order], term[order]
    first = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (doc[1:] != doc[:-1]))[: len(term)])
    times = np.diff(np.append(first, len(term)))
    terms, sizes = np.unique(term[first], return_counts=True)
    return terms, sizes, doc[first], times, lengths


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(n_docs, n_terms, ids, lengths, terms, sizes, docs, times): one row for each block of documents.

    Texts without a term, and null ones, are left out, and so are rows without an id. Terms are known by 64-bit hashes.
    """
    ship_package(docs.sparkSession)

    def row(ids: list[int], texts: list[bytes]) -> pa.RecordBatch:
        terms, sizes, doc, times, lengths = _postings(texts)
        return pa.RecordBatch.from_pydict({
            "n_docs": [int((lengths > 0).sum())], "n_terms": [int(lengths.sum())], "ids": [np.array(ids, np.int64).tobytes()],
            "lengths": [lengths.astype(np.int64).tobytes()], "terms": pa.array([terms.view(np.int64)], pa.list_(pa.int64())),
            "sizes": pa.array([sizes], pa.list_(pa.int64())), "docs": [doc.astype(np.uint16).tobytes()], "times": [times.astype(np.uint32).tobytes()]})

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                for name, text in zip(part.column(0).to_pylist(), as_bytes(part.column(1))):
                    if texts and (size + len(text) > _BLOCK_BYTES or len(texts) == _BLOCK_TEXTS):
                        yield row(ids, texts)
                        ids, texts, size = [], [], 0
                    ids.append(name)
                    texts.append(text)
                    size += len(text)
        if texts:
            yield row(ids, texts)

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    schema = "n_docs bigint, n_terms bigint, ids binary, lengths binary, terms array<bigint>, sizes array<bigint>, docs binary, times binary"
    return staged(rows.mapInArrow(blocks, schema), "lexical-index")


class Best:
    """The best documents of one query so far."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """A document with a lower score can't be among the best."""
        return max(1, int(self.scores[-1]) if len(self.scores) == self.k else 1)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            ids, scores = np.append(self.ids, ids[good]), np.append(self.scores, scores[good])
            order = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[order], scores[order]


def accumulate(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One list with the summed scores of several."""
    docs, scores = (np.concatenate(c) for c in zip(*lists))
    order = np.argsort(docs, kind="stable")
    docs, scores = docs[order], scores[order]
    first = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
    return docs[first], np.add.reduceat(scores, first)


def rank_block(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, best: Best, short: int = _SHORT, at_once: int = _DOCS_AT_ONCE) -> None:
    """Add a block's best documents; ``lists`` has the ascending documents and their positive scores for each term."""
    rare = [x for x in lists if len(x[0]) <= short]
    lists = [x for x in lists if len(x[0]) > short] + ([accumulate(rare)] if rare else [])
    lists.sort(key=lambda x: x[1].max())
    bounds = np.cumsum([x[1].max() for x in lists])
    for first in range(0, len(ids), at_once):
        # the first lists together can't reach the best documents
        skipped = int(np.searchsorted(bounds, best.least))
        if skipped == len(lists):
            break
        scores = np.zeros(min(at_once, len(ids) - first), np.int64)
        for docs, values in lists[skipped:]:
            a, b = np.searchsorted(docs, (first, first + at_once))
            scores[docs[a:b] - first] += values[a:b]
        found = np.flatnonzero(scores)
        scores = scores[found]
        for i in range(skipped - 1, -1, -1):
            hopeful = scores + bounds[i] >= best.least
            found, scores = found[hopeful], scores[hopeful]
            if not len(found):
                break
            docs, values = lists[i]
            at = np.minimum(np.searchsorted(docs, found + first), len(docs) - 1)
            scores = scores + np.where(docs[at] == found + first, values[at], 0)
        best.add(ids[found + first], scores)


def _block_lists(row: dict, terms: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int, length_share: int) -> list:
    """The documents and scores of each of ``terms`` in a block; None where it has none."""
    own = np.asarray(row["terms"]).view(np.uint64)
    ends = np.cumsum(row["sizes"])
    docs, times = np.frombuffer(row["docs"], np.uint16), np.frombuffer(row["times"], np.uint32)
    lengths = np.frombuffer(row["lengths"], np.int64)
    if length_share * int(lengths.max(initial=0)) * n_docs >= 1 << 63:
        lengths = lengths.astype(object)
    size = (100 - length_share + length_share * lengths * n_docs // max(1, n_terms)).astype(np.int64)
    at = np.minimum(np.searchsorted(own, terms), len(own) - 1) if len(own) else np.zeros(len(terms), np.int64)
    out: list = [None] * len(terms)
    for j in np.flatnonzero((own[at] == terms) & (weights > 0)) if len(own) else []:
        a, b = ends[at[j]] - row["sizes"][at[j]], ends[at[j]]
        doc, n = docs[a:b].astype(np.int64), times[a:b].astype(np.int64)
        scores = weights[j] * (1_000_000_000 * n // (1000 * n + 8 * size[doc]))
        if scores.min() > 0:
            out[j] = doc, scores
        elif scores.any():
            out[j] = doc[scores > 0], scores[scores > 0]
    return out


def search(index: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", query_id_col: str = "item_id", query_text_col: str = "text",
           length_share: int = 75, queries_at_once: int = 1000) -> DataFrame:
    """(query id, rank, id, score): the ``k`` best documents of an index for each row of ``queries``.

    A term that df of N documents hold weighs w = floor(1000 ln((2N + 2) / (2 df + 1))). A document that holds it tf times
    scores w (10^9 tf div (1000 tf + 8 m)) for it, where m = 100 - ``length_share`` + (``length_share`` n N div L), n counts the document's terms
    and L those of all documents. Scores add up over the query's terms, as often as they occur there. Documents
    without a positive score are left out, equal scores go by the smaller id, and ranks start at 1. Every row of ``queries`` is
    ranked by itself, so an id that repeats has several rankings; a text that is null or has no term has none.
    """
    spark = index.sparkSession
    ship_package(spark)
    asked = staged(queries.select(F.monotonically_increasing_id().alias("query"), F.col(query_id_col).alias("name"), F.col(query_text_col).alias("text")), "lexical-queries")

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms, sizes, query, times, _ = _postings(as_bytes(batch.column(1)))
        return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(query)), pa.array(np.repeat(terms, sizes).view(np.int64)), pa.array(times)], ["query", "term", "times"])

    wanted = staged(map_batches(asked.select("query", "text"), count, "query bigint, term bigint, times bigint"), "lexical-terms")
    n_docs, n_terms = (n or 0 for n in index.agg(F.sum("n_docs"), F.sum("n_terms")).first())
    held = index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("list")).select(F.col("list.terms").alias("term"), F.col("list.sizes").alias("n"))
    holders = held.join(wanted.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("n").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs).cast("double") + 2) / (2 * F.col("df") + 1)))
    n_parts = max(1, -(-asked.count() // queries_at_once))
    parts = wanted.join(holders, "term").groupBy(F.pmod(F.xxhash64("query"), F.lit(n_parts)).cast("int").alias("part")).agg(
        F.collect_list(F.struct("query", "term", "times", weight.alias("weight"))).alias("asked"))
    # a part is small, so Spark sends it to the blocks; if not, it splits the blocks of a part over tasks
    pairs = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1)))).join(staged(parts, "lexical-parts"), "part")

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, Best] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in ("ids", "lengths", "docs", "times")}
                row |= {c: batch.column(c)[i].values.to_numpy() for c in ("terms", "sizes")}
                query, term, times, weights = (batch.column("asked")[i].values.field(c).to_numpy() for c in ("query", "term", "times", "weight"))
                terms, which = np.unique(term.view(np.uint64), return_inverse=True)
                of_term = np.zeros(len(terms), np.int64)
                of_term[which] = weights
                lists = _block_lists(row, terms, of_term, n_docs, n_terms, length_share)
                ids = np.frombuffer(row["ids"], np.int64)
                order = np.argsort(query, kind="stable")
                for own in np.split(order, np.flatnonzero(np.diff(query[order])) + 1):
                    mine = [(lists[which[j]][0], lists[which[j]][1] * times[j]) for j in own if lists[which[j]] is not None]
                    if mine:
                        rank_block(mine, ids, best.setdefault(int(query[own[0]]), Best(k)))
        for query, top in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(top.ids), query)), pa.array(top.ids), pa.array(top.scores)], ["query", "id", "score"])

    columns = ["ids", "lengths", "terms", "sizes", "docs", "times", "asked"]
    found = pairs.select(*columns).mapInArrow(rank, "query bigint, id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).join(asked.select("query", "name"), "query").select(
        F.col("name").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
