"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts, from none to ``order`` bytes, with
the counts of the bytes that follow. A text's code length under a language
sums, for each byte, what its longest known context says; a byte that a
context has not seen costs an escape and is looked up in the next shorter
one. Counts are frozen after training. The shortest code wins.

The cost of a byte depends only on it and the ``order`` bytes before it, so
each distinct string of ``order + 1`` bytes is costed once a slice of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.bytes import buffer, slices

#: The answer for a null text and for one without letters.
UNDETERMINED = "und"


def _strings(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with those before it as one number, and its text; a text starts after line breaks."""
    pad, n = length - 1, len(offsets) - 1
    row = np.repeat(np.arange(n), np.diff(offsets))
    place = np.arange(len(data)) + pad * (row + 1)
    padded = np.full(len(data) + pad * n, 10, np.uint64)
    padded[place] = data
    code = padded.copy()
    for back in range(1, length):
        code[back:] |= padded[:-back] << np.uint64(8 * back)
    return code[place], row


class ContextTrees:
    """Byte contexts of each language, from counts of strings of ``order + 1`` bytes."""

    def __init__(self, order: int, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.order = order
        self.languages = sorted(counts)
        self.trees = [self._tree(*counts[language]) for language in self.languages]

    def _tree(self, codes: np.ndarray, count: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """For each context length: strings with their code lengths, and contexts with the cost of an escape."""
        tree = []
        for length in range(self.order + 1):
            mask = np.uint64((1 << 8 * (length + 1)) - 1)
            strings, place = np.unique(codes & mask, return_inverse=True)
            times = np.bincount(place, count)
            contexts, place = np.unique(strings >> np.uint64(8), return_inverse=True)
            total, distinct = np.bincount(place, times), np.bincount(place)
            tree.append((strings, -np.log2(times / (total + distinct)[place]), contexts, -np.log2(distinct / (total + distinct))))
        return tree

    @staticmethod
    def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return at, keys[at] == wanted

    def code_lengths(self, codes: np.ndarray) -> np.ndarray:
        """Bits that each language spends on the last byte of each string: one row for each string."""
        bits = np.zeros((len(codes), len(self.trees)))
        for column, tree in enumerate(self.trees):
            left = np.arange(len(codes))
            for length in range(self.order, -1, -1):
                strings, cost, contexts, escape = tree[length]
                wanted = codes[left] & np.uint64((1 << 8 * (length + 1)) - 1)
                at, seen = self._find(strings, wanted)
                bits[left[seen], column] += cost[at[seen]]
                left, wanted = left[~seen], wanted[~seen]
                at, seen = self._find(contexts, wanted >> np.uint64(8))
                bits[left[seen], column] += escape[at[seen]]
            bits[left, column] += 8  # a byte never seen: any of 256
        return bits

    def measure(self, column: pa.Array) -> np.ndarray:
        """Code length in bits of each text under each language."""
        data, offsets = buffer(column)
        codes, row = _strings(data, offsets, self.order + 1)
        place, distinct = pd.factorize(codes)
        bits = self.code_lengths(distinct)
        return np.column_stack([np.bincount(row, b[place], minlength=len(column)) for b in bits.T])


def train(docs: DataFrame, order: int = 3, per_language: int = 500) -> ContextTrees | None:
    """Learn from about ``per_language`` texts of each language in ``lang``, chosen by a hash of their ids.

    Rows without text, language or id are left out; null if none remain. The
    number of languages must be small enough for one process to hold their
    trees, a few megabytes each.
    """
    labelled = docs.select("doc_id", "text", "lang").where("doc_id is not null and text != '' and lang is not null")
    share = labelled.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share"))
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # One row for each language, so the texts stay where they are.
    sample = labelled.join(F.broadcast(share), "lang").where(spot < F.col("share")).select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes, row = _strings(*buffer(batch.column("text")), order + 1)
            language = batch.column("lang").dictionary_encode()
            number = language.indices.to_numpy()[row]
            for i, name in enumerate(language.dictionary.to_pylist()):
                found, count = np.unique(codes[number == i], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(found)), pa.array(found.view(np.int64)), pa.array(count)],
                                                 ["lang", "code", "n"])

    rows = sample.mapInArrow(run, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    if rows.empty:
        return None
    return ContextTrees(order, {
        language: (part["code"].to_numpy().astype(np.int64).view(np.uint64), part["n"].to_numpy().astype(float))
        for language, part in rows.groupby("lang")})


def _has_letter(column: pa.Array) -> np.ndarray:
    found = pc.fill_null(pc.match_substring_regex(column, "[A-Za-z]"), False).to_numpy(zero_copy_only=False).copy()
    for i in np.flatnonzero(~found).tolist():
        found[i] = any(map(str.isalpha, column[i].as_py() or ""))
    return found


def identify(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """The language of each whole text: ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` is the share of the best language when code lengths are read as
    probabilities. A text that is null or has no letter is ``und`` with score
    0, as is every text if there are no trees. Repeated rows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            known = _has_letter(batch.column("text")) & (trees is not None)
            bits = trees.measure(batch.column("text")) if trees else np.zeros((batch.num_rows, 1))
            names = np.array(trees.languages if trees else [UNDETERMINED], object)
            best = bits.argmin(1)
            share = 1 / np.exp2(np.maximum(bits.min(1)[:, None] - bits, -1000)).sum(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.where(known, names[best], UNDETERMINED), pa.string()),
                 pa.array(np.where(known, share, 0.0))], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
