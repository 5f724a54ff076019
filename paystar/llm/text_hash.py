"""Polynomial hashes of byte ranges and of word shingles, computed on whole arrays.

A text's prefix hashes make the hash of any byte range one subtraction and one product,
so words, shingles and fixed-size windows of many texts are hashed without a Python loop
over characters. Hashes are 64 bits wide, the same in every process and on every run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_FACTORS = np.random.default_rng(21).integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_BLOCK_BYTES = 1 << 20

_powers: list[np.ndarray] = []


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, from exponent 0 to n at least."""
    if not _powers or len(_powers[0]) <= n:
        size = max(n, _BLOCK_BYTES) + 1
        _powers[:] = [
            np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, base, np.uint64)]))
            for base in (_BASE, pow(_BASE, -1, 2**64))
        ]
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all its bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """n + 1 prefix hashes of n bytes; ``range_hashes`` turns two of them into a range's hash."""
    up, _ = _base_powers(len(data))
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, start, end) -> np.ndarray:
    """Hashes of the byte ranges [start, end), equal for equal bytes wherever they lie."""
    _, down = _base_powers(len(prefix))
    return (prefix[end] - prefix[start]) * down[start]


def _pieces(texts: Sequence[bytes]) -> Iterator[tuple[int, bytes]]:
    """Texts by number; a long one comes in several pieces, cut at white space."""
    for i, text in enumerate(texts):
        start = 0
        while len(text) - start > _BLOCK_BYTES:
            cut = _SPACE.search(text, start + _BLOCK_BYTES)
            if cut is None:
                break
            yield i, text[start : cut.start()]
            start = cut.end()
        yield i, text[start:] if start else text


def _block_word_hashes(pieces: list[tuple[int, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b" ".join(p for _, p in pieces), np.uint8)
    lower = np.where((data >= 65) & (data <= 90), data | np.uint8(32), data)
    word = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.diff(np.concatenate([[False], word, [False]]).astype(np.int8))
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    begins = np.cumsum([0] + [len(p) + 1 for _, p in pieces[:-1]])
    owner = np.array([i for i, _ in pieces])[np.searchsorted(begins, start, side="right") - 1]
    return owner, mix(range_hashes(prefix_hashes(lower), start, end))


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text, in order, with the number of its text.

    Words are runs of bytes other than space and the control characters from tab to
    carriage return; the letters A to Z count as lower case.
    """
    owners, hashes, block, size = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [], 0
    for piece in _pieces(texts):
        block.append(piece)
        size += len(piece[1])
        if size >= _BLOCK_BYTES:
            for out, part in zip((owners, hashes), _block_word_hashes(block)):
                out.append(part)
            block, size = [], 0
    if block:
        for out, part in zip((owners, hashes), _block_word_hashes(block)):
            out.append(part)
    return np.concatenate(owners), np.concatenate(hashes)


def shingle_sets(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Each text's set of five-word shingles as sorted distinct hashes.

    A text with fewer words is one shingle; a text without words has none.
    """
    owner, words = word_hashes(texts)
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    rolled = np.zeros(n, np.uint64)
    for place, factor in enumerate(_PLACE_FACTORS):
        rolled += words[place : place + n] * factor
    rolled = mix(rolled)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= SHINGLE_WORDS:
            out.append(np.unique(rolled[a : b - SHINGLE_WORDS + 1]))
        elif b > a:
            short = (words[a:b] * _PLACE_FACTORS[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mix(np.array([short])))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
