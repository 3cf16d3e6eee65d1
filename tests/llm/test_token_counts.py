"""Token counts against the public library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from ledgerflow.llm.token_counts import WordCounter, count_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def expected(library, texts):
    return [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_matches_library(documents, library):
    rng = random.Random(7)
    texts = ["", None, " \n\t", "Don't STOP<|endoftext|>now<|startoftext|>", "ΑΣ ΟΔΟΣ İstanbul ẞ", "été É", "漢字 かな 12345",
             "x" * 4000, "it's'll 'S ''s", "a b c​d\x1ce\x85f", "<|endoftext", "😀😀 !!!..."]
    texts += ["".join(rng.choices("aethINGsé'. \n1!ç<|>", k=rng.randint(1, 300))) for _ in range(300)]
    rows = count_tokens(documents(list(enumerate(texts))), FILE).collect()
    assert [r.n_tokens for r in sorted(rows)] == expected(library, texts)
    assert [r.n_bytes for r in sorted(rows)] == [len((t or "").encode()) for t in texts]


def test_every_character(library):
    """Single characters between letters, for splitting, lower case and white space."""
    with open(FILE, encoding="utf-8") as file:
        counter = WordCounter(file.read())
    texts = [f"a{chr(i)}b" for i in range(0x3000) if i not in range(0xD800, 0xE000)]
    got = []
    for text in texts:
        special, words = counter.split(text)
        got.append(special + sum(counter.count_word(w.encode() + b"\xff") for w in words))
    differing = [hex(ord(t[1])) for t, a, b in zip(texts, got, expected(library, texts)) if a != b]
    assert not differing


def test_empty_table(documents):
    assert count_tokens(documents([]), FILE).count() == 0
