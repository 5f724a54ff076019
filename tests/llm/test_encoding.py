"""Remembered ids of text pieces, against the tokenizers library on whole texts."""

import os
import random

import numpy as np
import pytest

from paystar.llm import encoding

# made-up texts are drawn from these: marks that combine, letters that decompose, several kinds of
# white space, contractions and special tokens
PARTS = [*"aZbé́ \n\t .,'!<|>s\x1c\x85 ²5٣ßΣİ漢😀_-…«;̸=&", "'s", "'ll", " the", "\n\n", "  ", "don't",
         "<|endoftext|>", "<|ENDoftext|>", "क़", "שׁ", "Å", "y" * 150]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("most", [5_000_000, 500])
def test_pieces_give_the_ids_of_whole_texts(name, most, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(encoding, "_MOST_CHARACTERS_KEPT", most)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, "rb") as f:
        encoder = encoding.WordEncoder(f.read())
    rng = random.Random(6)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 25))) for _ in range(4000)]
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in [*encoder.encode(texts[:3000]), *encoder.encode(texts[3000:])]] == want
