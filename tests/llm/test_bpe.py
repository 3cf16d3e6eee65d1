"""Encoding against the public library, and exact round trips."""

import base64
import os
import random

import pytest
import tiktoken

from ledgerflow.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

TEXTS = [
    "", None, " ", "\n\n  a", "Hello  world's 1234 don't", "é𝄞漢字かな ßẞ", "x" * 5000, "ab" * 3000 + " \t ", "!!!???...",
    "<|endoftext|> stays text", "  x\r\n", "नमस्ते दुनिया", "á ñ", "0" * 700,
]


@pytest.fixture(scope="module")
def library():
    with open(FILE, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_matches_library_and_decodes(documents, library):
    rng = random.Random(6)
    texts = TEXTS + ["".join(rng.choices("aeth n\n.é'sß1漢", k=rng.randint(1, 200))) for _ in range(200)]
    table = documents([(i, t) for i, t in enumerate(texts)])
    rows = bpe.decode(bpe.encode(table, FILE), FILE).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_perfect_hash_is_minimal():
    keys = [str(i).encode() for i in range(5000)]
    table = bpe.PerfectHash(keys)
    assert sorted(table.slots.tolist()) == list(range(5000))
    assert table.find(keys) == list(range(5000)) and table.find([b"x", b"-1"]) == [-1, -1]


def test_empty_table(documents):
    assert bpe.decode(bpe.encode(documents([]), FILE), FILE).count() == 0
