"""Language identification by cross-parsing.

For each language, a suffix automaton holds every substring of some labelled passages. A
text is cut, from left to right, into the longest phrases that occur in those passages.
The better a language explains a text, the fewer phrases are needed. Phrase counts are
normalised to bits for each character, so that languages with more passages gain nothing.

Texts are parsed in strips of equal length that step through the automaton side by side,
one array operation for each character position. A strip's end closes a phrase in every
language alike.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystar.llm.tasks import as_texts, map_batches

UNDETERMINED = "und"
_STRIP = 128
_CHARACTERS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Labelled passages by language; automata are built from them in each Python process."""

    languages: tuple[str, ...]
    passages: tuple[str, ...]


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        passages_per_language: int = 48, passage_characters: int = 800) -> LanguageModel:
    """Learn from a bounded sample: a passage from each of ``passages_per_language`` texts of every language.

    The texts with the lowest hashes of id and text are taken, and a passage of at most
    ``passage_characters`` starts at a hashed place. Rows without a label or text are left out.
    """
    key = F.xxhash64(F.col(id_col).cast("string"), F.col(text_col))
    room = F.greatest(F.length(text_col) - F.lit(passage_characters), F.lit(0)) + 1
    rows = (
        labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
        .select(F.col(lang_col).alias("lang"), key.alias("key"),
                F.col(text_col).substr((F.pmod(key, room) + 1).cast("int"), F.lit(passage_characters)).alias("passage"))
        .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("key", "passage")))
        .where(F.col("n") <= passages_per_language)
        .orderBy("lang", "n").collect()
    )
    languages = tuple(dict.fromkeys(r["lang"] for r in rows))
    return LanguageModel(languages, tuple("\n".join(r["passage"] for r in rows if r["lang"] == x) for x in languages))


def _letters(text: str) -> np.ndarray:
    """Code points in lower case, each run of other characters than letters as one zero."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    codes = np.where(_is_letter()[codes], codes, 0)
    return codes[(codes != 0) | np.append(True, codes[:-1] != 0)] if len(codes) else codes


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``codes``; state 0 is the start."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                split = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = split
                    p = link[p]
                link[q] = link[new] = split
        last = new
    return step


class _Parser:
    """Counts the phrases of many texts under every language's automaton."""

    def __init__(self, model: LanguageModel):
        texts = [_letters(p) for p in model.passages]
        known = np.unique(np.concatenate([np.zeros(1, np.uint32), *texts]))
        self._symbol = np.full(0x110000, len(known), np.int32)  # the last symbol: not in any passage
        self._symbol[known] = np.arange(len(known))
        self._width = len(known) + 1
        self._bits = np.array([np.log2(max(2, len(t))) for t in texts])
        self._tables = [self._table(self._symbol[t]) for t in texts]

    def _table(self, symbols: np.ndarray) -> np.ndarray:
        """Next state for each state and symbol, times the width; negative where a new phrase starts."""
        step = suffix_automaton(symbols.tolist())
        restart = np.zeros(self._width, np.int32)
        for c, to in step[0].items():
            restart[c] = to
        table = np.tile(-restart * self._width - 1, (len(step), 1))
        for state, after in enumerate(step):
            if after:
                table[state, list(after)] = np.fromiter(after.values(), np.int32) * self._width
        return table.ravel().astype(np.int32)

    def bits(self, texts: list[np.ndarray]) -> np.ndarray:
        """Bits for each character of every text (row) under every language (column)."""
        sizes = np.array([len(t) for t in texts])
        strips = -(-sizes // _STRIP)
        owner = np.repeat(np.arange(len(texts)), strips)
        grid = np.full((len(owner), _STRIP), -1, np.int32)
        at = np.cumsum(strips) - strips
        flat = grid.ravel()
        for t, first in zip(texts, at):
            flat[first * _STRIP : first * _STRIP + len(t)] = self._symbol[t]
        columns = np.ascontiguousarray(grid.T)
        out = np.zeros((len(texts), len(self._tables)))
        for k, table in enumerate(self._tables):
            state = np.zeros(len(owner), np.int32)
            phrases = np.ones(len(owner), np.int64)
            for column in columns:
                to = table[state + np.maximum(column, 0)]
                fresh = to < 0
                to[fresh] = -to[fresh] - 1
                phrases += fresh & (column >= 0)
                state = to
            out[:, k] = np.bincount(owner, phrases, len(texts)) * self._bits[k]
        return out / np.maximum(sizes, 1)[:, None]


@lru_cache(maxsize=2)
def _parser(model: LanguageModel) -> _Parser:
    """One parser for each model and Python process."""
    return _Parser(model)


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, bits): the language of every whole text.

    ``score`` is how many bits the language saves against the next best one, as a share of
    the latter's, from 0 to 1. It is 1 when only one language was learned. Texts that are null
    or hold no letter are ``und`` with score 0, and so is every text if nothing was learned.
    Equal bits go to the language that sorts first. ``bits`` is what a character costs in that language: little where its
    phrases are known, and far more in a language or script that was never learned. It is null for ``und``. Ids may be null or repeat.
    """

    def classify(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, scores, costs = [], [], []
        parser = _parser(model) if model.languages else None
        texts, held = [], 0

        def settle() -> None:
            readable = [i for i, t in enumerate(texts) if t.any()] if parser else []
            best, share, cost = [UNDETERMINED] * len(texts), [0.0] * len(texts), [None] * len(texts)
            if readable:
                bits = parser.bits([texts[i] for i in readable])
                order = np.argsort(bits, axis=1, kind="stable")
                low = np.take_along_axis(bits, order, 1)
                gain = 1 - low[:, 0] / low[:, 1] if bits.shape[1] > 1 else np.ones(len(readable))
                for i, k, g, b in zip(readable, order[:, 0], gain, low[:, 0]):
                    best[i], share[i], cost[i] = model.languages[k], float(g), float(b)
            names.extend(best)
            scores.extend(share)
            costs.extend(cost)

        for text in as_texts(batch.column(1)):
            texts.append(_letters(text))
            held += len(text)
            if held >= _CHARACTERS_AT_ONCE:
                settle()
                texts, held = [], 0
        settle()
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(costs, pa.float64())],
                                          [id_col, "lang_pred", "score", "bits"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), classify, f"`{id_col}` {id_type}, lang_pred string, score double, bits double")
