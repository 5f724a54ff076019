"""Token counts of whole texts under a SentencePiece byte-pair vocabulary.

Texts are cut before each word, where no piece of the vocabulary can cross. Words that a
task hasn't met yet are split into characters, held together in ragged arrays and merged by
rank for all words at once (``merging``). A text's count is the sum of its words' counts.

A word is merged in parts, cut between characters that stand side by side in no piece, as no merge can join them. So
text without spaces, such as Chinese or encoded data, doesn't become one long sequence.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paystar.llm.merging import PairRanks
from paystar.llm.tasks import as_texts, map_batches, read_file_bytes

_SPACE = "▁"  # stands for a space inside pieces
_MOST_CHARACTERS_KEPT = 5_000_000


class PieceCounter:
    """Counts the pieces of texts as the sentencepiece library encodes them, without begin or end pieces."""

    def __init__(self, model: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        special = [library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i) for i in ids]
        if not any(map(library.is_byte, ids)) or library.normalize("ﬁ  a") != f"{_SPACE}ﬁ{_SPACE}{_SPACE}a":
            raise ValueError("counts need a vocabulary with byte pieces that leaves texts as they are")
        pieces = {library.id_to_piece(i): i for i in ids if not special[i]}
        score = {i: library.get_score(i) for i in pieces.values()}
        n = len(ids)
        # characters without a piece become as many byte pieces as UTF-8 needs
        self._character = np.full(0x110000, n + 4, np.int32)
        for limit, n_bytes in ((0x10000, 3), (0x800, 2), (0x80, 1)):
            self._character[:limit] = n + n_bytes
        for piece, i in pieces.items():
            if len(piece) == 1:
                self._character[ord(piece)] = i
        self._cost = np.append(np.ones(n + 1, np.int64), [1, 2, 3, 4])[: n + 5]
        self._cost[n + 1 :] = [1, 2, 3, 4]
        pairs = [(pieces[p[:k]], pieces[p[k:]], i) for p, i in pieces.items() for k in range(1, len(p)) if p[:k] in pieces and p[k:] in pieces]
        left, right, merged = np.array(pairs, np.int64).T
        ranks = np.unique([-score[i] for i in pieces.values()], return_inverse=True)[1]
        rank_of = np.zeros(n, np.int64)
        rank_of[list(pieces.values())] = ranks
        used, times = np.unique(rank_of[np.unique(merged)], return_counts=True)
        self._pairs = PairRanks(left, right, rank_of[merged], merged, n + 5, used[times > 1])
        self._by_word = not any(re.search(f"[^{_SPACE}]{_SPACE}", p) for p in pieces)
        spaces = {len(p) for p in pieces if not p.strip(_SPACE)}
        self._widest = max(spaces) if spaces == set(range(1, max(spaces, default=0) + 1)) else 0
        neighbours = [(ord(a) << 21) + ord(b) for p in pieces for a, b in zip(p, p[1:])]
        self._neighbours = np.unique(np.array(neighbours, np.int64))
        self._known: dict[str, int] = {}
        self._size = 0

    def _words(self, text: str) -> list[str]:
        """Sequences that merge on their own; each stands for a space and then its characters."""
        if not text:
            return []
        if _SPACE in text:
            text = text.replace(_SPACE, " ")
        if not self._by_word:
            return [text]
        words = text.split(" ")
        if "" not in words:
            return words
        out, empty = [], 0
        for word in words:
            if word:
                out.append(" " * empty + word)
                empty = 0
            else:
                empty += 1
        return out + [" " * (empty - 1)] * (empty > 0)

    def _count_new(self, words: list[str]) -> np.ndarray:
        extra = np.zeros(len(words), np.int64)
        sequences = []
        for i, word in enumerate(words):
            lead = len(word) - len(word.lstrip(" "))
            if self._widest and lead > 2 * self._widest:  # full pieces of spaces form from the left
                extra[i] = (lead - self._widest) // self._widest
                word = word[extra[i] * self._widest :]
            sequences.append(" " + word)
        codes = np.frombuffer("".join(sequences).replace(" ", _SPACE).encode("utf-32-le"), np.uint32)
        owner = np.repeat(np.arange(len(words)), [len(s) for s in sequences])
        pair = (codes[:-1].astype(np.int64) << 21) + codes[1:]
        at = np.minimum(np.searchsorted(self._neighbours, pair), len(self._neighbours) - 1)
        part = np.cumsum(np.append(0, (self._neighbours[at] != pair) | (owner[1:] != owner[:-1])))
        owner = owner[np.append(True, part[1:] != part[:-1])]  # of each part
        symbols, part = self._pairs.merge(self._character[codes], part)
        return extra + np.bincount(owner[part], self._cost[symbols], len(words)).astype(np.int64)

    def count(self, texts: list[str]) -> list[int]:
        """Pieces of each text. Counts of words are remembered, up to a fixed number of characters."""
        split = [self._words(t) for t in texts]
        seen = set()
        for words in split:
            seen.update(words)
        if self._size > _MOST_CHARACTERS_KEPT:
            self._known, self._size = {}, 0
        new = [w for w in seen if w not in self._known]
        self._size += sum(map(len, new))
        for start in range(0, len(new), 100_000):
            part = new[start : start + 100_000]
            self._known.update(zip(part, self._count_new(part).tolist()))
        return [sum(map(self._known.__getitem__, words)) for words in split]


_counters: dict[int, PieceCounter] = {}


def _counter(model: bytes) -> PieceCounter:
    """One counter for each model and Python process."""
    key = hash(model)
    if key not in _counters:
        _counters[key] = PieceCounter(model)
    return _counters[key]


def token_counts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 4096, texts_at_once: int = 1000) -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit): the size of every whole text.

    ``over_limit`` tells whether the text has more than ``limit`` tokens. A null or empty
    text has no bytes and no tokens. Ids may be null or repeat: each row is counted by itself.
    """
    model = read_file_bytes(docs.sparkSession, model_path)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, sizes = [], []
        for start in range(0, batch.num_rows, texts_at_once):
            texts = as_texts(batch.column(1).slice(start, texts_at_once))
            tokens += _counter(model).count(texts)
            sizes += [len(t.encode()) for t in texts]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
            [id_col, "n_bytes", "n_tokens", "over_limit"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), count,
                       f"`{id_col}` {id_type}, n_bytes bigint, n_tokens bigint, over_limit boolean")
