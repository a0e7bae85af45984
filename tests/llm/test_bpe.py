"""Byte-level BPE of single words, however long, against the tokenizers library."""

import os
import random
import time

import pytest
from tokenizers import Tokenizer

from ledgerworks.llm.bpe import ByteBpe


@pytest.fixture(scope="module")
def definition():
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8") as f:
        return f.read()


def test_long_and_repetitive_words_equal_the_library(definition):
    pick = random.Random(3)
    words = ["a" * n for n in (1, 2, 3, 7, 64, 65, 4097)] + ["ab" * 700, "é" * 333, "\U0001f600" * 50]
    words += ["".join(pick.choices("etaoinshr", k=n)) for n in (2, 5, 31, 32, 33, 1000, 20_000)]
    bpe, library = ByteBpe(definition), Tokenizer.from_str(definition)
    ids, starts = bpe.encode(words)
    for word, a, b in zip(words, starts, starts[1:]):
        assert ids[a:b].tolist() == library.encode(word, add_special_tokens=False).ids


def test_a_word_of_a_million_letters_takes_seconds(definition):
    word = "".join(random.Random(4).choices("etaoinshr", k=1_000_000))
    bpe, began = ByteBpe(definition), time.process_time()
    ids, starts = bpe.encode([word])
    assert bpe.decode(ids, starts) == [word.encode()]
    assert time.process_time() - began < 120
