"""Token ids of whole texts from a file of the tokenizers library.

Most words of a corpus repeat, so each task encodes every different piece of text once and joins
the remembered ids. Texts are cut only where the pre-tokenizer cuts them as well: around white
space, and between letters or digits and ASCII punctuation. A space stays with what follows it.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np

# Python also takes four control characters for white space, which the library doesn't
_SPACE, _VISIBLE = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
# Latin and Cyrillic letters and digits; İ is left out, as lower case turns it into a letter and a mark, which would join the punctuation
_PLAIN = r"[a-zA-Z0-9\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u02af\u0400-\u0481\u048a-\u052f]"
_PIECE = re.compile(rf" ?{_PLAIN}++(?=[!-/:-@\[-`{{-~]|{_SPACE}|\Z)| ?{_VISIBLE}+|{_SPACE}+(?!{_VISIBLE})|{_SPACE}")
_MOST_CHARACTERS_KEPT = 5_000_000


class WordEncoder:
    """Encodes texts to little-endian ids, 16 bits wide where the vocabulary allows it, else 32.

    Pieces seen lately are remembered in two generations. When the newer one is full, it
    replaces the older one, so that frequent pieces stay and memory is bounded.
    """

    def __init__(self, tokenizer: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_buffer(tokenizer)
        self._library.no_truncation()
        self._library.no_padding()
        self.vocabulary_size = self._library.get_vocab_size()
        self.dtype = np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")
        # texts with such a token are encoded as a whole, as a cut could fall inside it
        added = self._library.get_added_tokens_decoder()
        self._added = re.compile("|".join(re.escape(t.content) for t in added.values()) or r"(?!)", re.IGNORECASE)
        # one that takes no white space from its neighbours can stand between pieces
        self._between = next(((t.content, i) for i, t in added.items() if not (t.lstrip or t.rstrip or t.single_word or t.normalized)), None)
        self._newer: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._size = 0

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes() for e in self._library.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str], at_once: int = 500) -> list[bytes]:
        """The ids of each piece; many pieces form one text with an added token between them, as each text costs time."""
        if self._between is None:
            return self._encode_whole(pieces)
        token, token_id = self._between
        texts = [token.join(pieces[i : i + at_once]) + token for i in range(0, len(pieces), at_once)]
        encoded = self._library.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in encoded), self.dtype)
        ends = np.flatnonzero(ids == token_id) * self.dtype.itemsize
        starts = np.concatenate([[0], ends[:-1] + self.dtype.itemsize])
        joined = ids.tobytes()
        return [joined[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]

    def _learn(self, pieces: set[str]) -> None:
        """Put the ids of all ``pieces`` into the newer generation."""
        if self._size > _MOST_CHARACTERS_KEPT:
            self._newer, self._older, self._size = {}, self._newer, 0
        missing = [p for p in pieces if p not in self._newer]
        self._size += sum(map(len, missing))
        new = []
        for piece in missing:
            if piece in self._older:
                self._newer[piece] = self._older[piece]
            else:
                new.append(piece)
        for start in range(0, len(new), 20_000):
            part = new[start : start + 20_000]
            self._newer.update(zip(part, self._encode_pieces(part)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, without special tokens at its ends.

        Each call of the library has a cost of its own, so the new pieces of all texts go there together.
        """
        whole = [t for t in texts if self._added.search(t)]
        known_whole = dict(zip(whole, self._encode_whole(whole)))
        split = [[] if t in known_whole else _PIECE.findall(t) for t in texts]
        self._learn(set(chain.from_iterable(split)))
        return [known_whole[t] if t in known_whole else b"".join(map(self._newer.__getitem__, pieces)) for t, pieces in zip(texts, split)]


_encoders: dict[int, WordEncoder] = {}


def word_encoder(tokenizer: bytes) -> WordEncoder:
    """One encoder for each tokenizer and Python process."""
    key = hash(tokenizer)
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer)
    return _encoders[key]


def forget_encoders() -> None:
    """Free the encoders of this Python process and all they remember."""
    _encoders.clear()
