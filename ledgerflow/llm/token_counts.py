"""Token counts for a word-level BPE vocabulary, without encoding most words.

When the vocabulary is loaded, each of its strings that ends a word is merged
once. Those that come out whole are proven to encode alone as one token. In a
text, words among them count one; only the others are merged.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ledgerflow.llm.bpe import Remembered, merge
from ledgerflow.llm.bytes import slices

#: Marks the end of a word; this byte never occurs in UTF-8.
_END = b"\xff"


def _byte_of() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files: itself if printable, else from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordCounter:
    """Counts the tokens of texts by a vocabulary file of the ``tokenizers`` library."""

    def __init__(self, file: str):
        spec = json.loads(file)
        byte_of, suffix = _byte_of(), spec["model"]["end_of_word_suffix"]

        def raw(token: str) -> bytes:
            body = token.removesuffix(suffix)
            return bytes(map(byte_of.__getitem__, body)) + (_END if body != token else b"")

        pairs = [tuple(map(raw, m if isinstance(m, list) else m.split(" "))) for m in spec["model"]["merges"]]
        self.ranks = {a + b: i for i, (a, b) in enumerate(pairs)}
        self.left = {a + b: len(a) for a, b in pairs}
        if len(self.ranks) != len(pairs):
            raise ValueError("two merges make the same token")
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]))
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        whole = [t for t in map(raw, spec["model"]["vocab"]) if t.endswith(_END)]
        self.alone = {t for t in whole if len(self.merged(t)) == 1}
        self.known = Remembered(lambda words: [self.count_word(w.encode() + _END) for w in words])

    def merged(self, word: bytes) -> list[bytes]:
        return merge(word, self.ranks, 1, self.left)

    def count_word(self, word: bytes) -> int:
        return 1 if word in self.alone else len(self.merged(word))

    def split(self, text: str) -> tuple[int, list[str]]:
        """How many special tokens a text spells out, and its words."""
        parts = self.special.split(text)
        words = []
        for part in parts:
            if not part.isascii():
                # Letters are lowered one by one: no special form of sigma at the end of a word.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            words += self.words(part.lower())
        return len(parts) - 1, words


@lru_cache(maxsize=2)
def _counter(file: str) -> WordCounter:
    """One counter for each worker process."""
    return WordCounter(file)


def count_tokens(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """The number of tokens of each whole text, without added special tokens.

    Special tokens that a text spells out count one, as the library's default
    has it. Returns ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``; a null
    text is empty, other columns are ignored and repeated rows stay. The file
    is read where the job is started and sent to the workers, under two
    megabytes.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        count = counter.known.__getitem__
        for batch in slices(batches):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            split = [counter.split(text) for text in texts]
            counter.known.learn({w for _, words in split for w in words})
            tokens = np.array([special + sum(map(count, words)) for special, words in split], np.int64)
            size = np.array([len(text.encode()) for text in texts], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size), pa.array(tokens)],
                                             ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
