"""Quality classifier: a factorisation machine over words, structure and metadata.

A text's features are its hashed words (a vector of length 1), statistics of
its structure, and the order of magnitude of its length and of the stated
``n_chars``. The score is the logistic function of

    bias + sum(w_i x_i) + sum over i < j of <v_i, v_j> x_i x_j

where the pairs cost linear time: for each factor they are half the square of
the sum less the sum of the squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.bytes import buffer, slices, word_hashes, words

#: Buckets of hashed words; the other features follow after them.
WORD_BUCKETS = 1 << 16
_LENGTHS = 33
N_FEATURES = WORD_BUCKETS + 16 + 2 * _LENGTHS


class Features(NamedTuple):
    """Sparse rows: ``offsets`` delimits each text's part of ``index`` and ``value``."""

    index: np.ndarray
    value: np.ndarray
    offsets: np.ndarray


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each row's part, 0 for an empty one."""
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


_CLASSES = np.zeros(256, np.int64)
_CLASSES[[*range(ord("A"), ord("Z") + 1)]] = 1
_CLASSES[[*range(ord("0"), ord("9") + 1)]] = 2
_CLASSES[[*b"#$%&*|!<>{}[]\\^~=+_/@"]] = 3
_CLASSES[[*b" \t\r"]] = 4
_CLASSES[10] = 5
_CLASSES[[*b".,;:?"]] = 6


def features(batch: pa.RecordBatch) -> Features:
    """Features of the rows of ``text`` and ``n_chars``."""
    data, offsets = buffer(batch.column("text"))
    size, n = np.diff(offsets), batch.num_rows
    starts, stops, row = words(data, offsets)
    hashes = word_hashes(data, starts, stops) % np.uint64(WORD_BUCKETS)
    packed, count = np.unique(row.astype(np.uint64) * np.uint64(WORD_BUCKETS) + hashes, return_counts=True)
    word_row = (packed // np.uint64(WORD_BUCKETS)).astype(np.int64)
    norm = np.sqrt(np.bincount(word_row, count.astype(float) ** 2, minlength=n))

    of_byte = np.repeat(np.arange(n), size)
    shares = np.bincount(of_byte * 8 + _CLASSES[data], minlength=8 * n).reshape(n, 8)[:, 1:7] / np.maximum(size, 1)[:, None]
    n_words = np.maximum(np.bincount(row, minlength=n), 1)
    distinct = np.bincount(word_row, minlength=n) / n_words
    again = np.zeros(len(row), bool)
    if len(row) > 1:
        again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    structure = np.column_stack([
        shares, np.minimum(1, 10 * shares[:, 2]), distinct, np.bincount(row, again, minlength=n) / n_words,
        np.minimum(np.bincount(row, stops - starts, minlength=n) / n_words / 20, 1), size == 0,
    ])

    stated = pc.fill_null(batch.column("n_chars").cast(pa.float64()), 0).to_numpy(zero_copy_only=False)
    magnitude = lambda x: np.minimum(np.log2(np.maximum(x, 0) + 1).astype(np.int64), _LENGTHS - 1)
    first = WORD_BUCKETS + 16
    index = np.column_stack([
        np.tile(WORD_BUCKETS + np.arange(structure.shape[1]), (n, 1)), first + magnitude(size), first + _LENGTHS + magnitude(stated)])
    value = np.column_stack([structure, np.full((n, 2), 0.3)])

    rows = np.concatenate([word_row, np.repeat(np.arange(n), index.shape[1])])
    order = np.argsort(rows, kind="stable")
    counts = np.bincount(rows, minlength=n)
    return Features(
        np.concatenate([(packed % np.uint64(WORD_BUCKETS)).astype(np.int64), index.ravel()])[order].astype(np.int32),
        np.concatenate([count / norm[word_row], value.ravel()])[order].astype(np.float32),
        np.concatenate([[0], np.cumsum(counts)]))


class FactorisationMachine:
    """Logistic factorisation machine, trained by Adagrad in small batches."""

    def __init__(self, factors: int = 4, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.bias = 0.0
        self.weight = np.zeros(N_FEATURES)
        self.factor = rng.normal(0, 0.01, (N_FEATURES, factors))

    def margin(self, x: Features) -> np.ndarray:
        value = x.value.astype(float)
        parts = self.factor[x.index] * value[:, None]
        pairs = (_sums(parts, x.offsets) ** 2 - _sums(parts**2, x.offsets)).sum(1) / 2
        return self.bias + _sums(self.weight[x.index] * value, x.offsets) + pairs

    def score(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = 2000, rate: float = 0.1,
            shrink: float = 1e-5, seed: int = 0) -> FactorisationMachine:
        """Learn from the index and value arrays of each text, in about ``steps`` batches of 32."""
        rng = np.random.default_rng(seed)
        seen_weight, seen_factor, seen_bias = np.full(N_FEATURES, 1e-3), np.full(self.factor.shape, 1e-3), 1e-3
        batches = max(1, len(rows) // 32)
        for _ in range(-(-steps // batches)):
            for part in np.array_split(rng.permutation(len(rows)), batches):
                x = Features(np.concatenate([rows[i][0] for i in part]), np.concatenate([rows[i][1] for i in part]),
                             np.concatenate([[0], np.cumsum([len(rows[i][0]) for i in part])]))
                error = (self.score(x) - labels[part]) / len(part)
                step = np.repeat(error, np.diff(x.offsets)) * x.value
                parts = self.factor[x.index] * x.value[:, None]
                others = np.repeat(_sums(parts, x.offsets), np.diff(x.offsets), axis=0) - parts
                which, place = np.unique(x.index, return_inverse=True)
                weight = np.bincount(place, step) + shrink * self.weight[which]
                factor = np.column_stack([np.bincount(place, step * o) for o in others.T]) + shrink * self.factor[which]
                seen_weight[which] += weight**2
                seen_factor[which] += factor**2
                seen_bias += error.sum() ** 2
                self.weight[which] -= rate * weight / np.sqrt(seen_weight[which])
                self.factor[which] -= rate / 4 * factor / np.sqrt(seen_factor[which])
                self.bias -= rate * error.sum() / np.sqrt(seen_bias)
        return self


def train(docs: DataFrame, labels: DataFrame, sample: int = 3000) -> FactorisationMachine:
    """Learn from at most ``sample`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Rows without an
    id or a label are left out. Without any label every text scores about 0.5. The
    bound keeps the sample small enough to broadcast and to learn in one
    process.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = features(batch)
            cut = x.offsets[1:-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array([p.tobytes() for p in np.split(x.index, cut)]),
                 pa.array([p.tobytes() for p in np.split(x.value, cut)])], ["doc_id", "label", "index", "value"])

    rows = (
        docs.select("doc_id", "text", F.col("n_chars").cast("double").alias("n_chars"))
        .join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id").agg(F.min(F.struct("text", "n_chars", "label")).alias("row"))  # one text for a repeated id
        .select("doc_id", "row.*")
        .mapInArrow(run, "doc_id long, label int, index binary, value binary").collect()
    )
    rows.sort(key=lambda r: r["doc_id"])
    model = FactorisationMachine()
    if rows:
        arrays = [(np.frombuffer(r["index"], np.int32), np.frombuffer(r["value"], np.float32)) for r in rows]
        model.fit(arrays, np.array([r["label"] > 0 for r in rows], float))
    return model


def score(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Score each whole text from 0 to 1, higher for label 1: ``doc_id`` and ``score``.

    A null text is empty and still scored. Repeated rows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(features(batch)))], ["doc_id", "score"])

    return docs.select("doc_id", "text", "n_chars").mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: FactorisationMachine, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more, with all columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(model.score(features(batch)) >= threshold))

    return docs.mapInArrow(run, docs.schema)
