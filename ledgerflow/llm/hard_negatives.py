"""Hard negatives for contrastive training, by angular triangle filtering.

A positive of an anchor is a near vector of the same label; a hard negative has
another label but scores nearly as high. Scores are inner products of whole
numbers, so ties are exact.

Every vector's angles to a few reference directions are stored. For two
vectors, the triangle inequality turns these into an interval that holds the
cosine of the angle between them, and their lengths turn that into bounds of
the score, widened by more than any rounding. Only pairs whose interval overlaps
the anchor's window of wanted scores are scored exactly. References are at
right angles, along the directions in which the vectors are longest, so their
angles count together and leave narrow intervals.

Anchors are taken in blocks of bounded size, each sent to every task, so the
table of vectors is read once for each block and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.best import Best
from ledgerflow.llm.storage import saved
from ledgerflow.llm.units import as_arrays, entries, in_units, moments, of_common_length
from ledgerflow.session import empty_frame
from ledgerflow.sources.tables import spread

#: Share of the vectors' squared lengths that the reference directions hold.
_COVERED = 15 / 16
#: Anchors and vectors compared in one step.
_ANCHORS, _VECTORS = 512, 8192
#: Pairs scored in one step.
_PAIRS = 1 << 16
#: Longer vectors have products that 64 bits cannot compare.
_LONGEST = float(1 << 55)
_PAIRS_FOUND = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


class Scored:
    """Vectors with what bounds their products: length, angles to the references, and angle to all that these span."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, units: np.ndarray, cosines: np.ndarray):
        self.ids, self.labels, self.units = ids, labels, units
        length = np.sqrt((units.astype(float) ** 2).sum(1))
        rest = np.sqrt(np.maximum(0, 1 - (cosines.astype(float) ** 2).sum(1)) + 1e-6)  # never too small by rounding
        #: The middle of a score's interval is the product of these, and half its width that of ``spread``.
        self.middle = (cosines * length[:, None]).astype(np.float32)
        slack = np.sqrt(4e-7 * (cosines.shape[1] + 16))
        self.spread = np.column_stack([rest * length, slack * length]).astype(np.float32)

    def __len__(self) -> int:
        return len(self.ids)

    def part(self, rows) -> Scored:
        out = object.__new__(Scored)
        for name, value in vars(self).items():
            setattr(out, name, value[rows])
        return out

    def highest(self, others: Scored) -> np.ndarray:
        """The upper bound of each score with ``others``."""
        return np.column_stack([self.middle, self.spread]) @ np.column_stack([others.middle, others.spread]).T

    def lowest(self, others: Scored, i: np.ndarray, j: np.ndarray, highest: np.ndarray) -> np.ndarray:
        """The lower bound of the scores of some pairs, given their upper bound."""
        return highest - 2 * (self.spread[i] * others.spread[j]).sum(1)

    def scores(self, others: Scored, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The exact scores of some pairs."""
        parts = [(self.units[i[at : at + _PAIRS]] * others.units[j[at : at + _PAIRS]]).sum(1) for at in range(0, len(i), _PAIRS)]
        return np.concatenate([np.zeros(0, np.int64), *parts])


def _scored(table: pa.RecordBatch) -> Scored:
    return Scored(table.column(0).to_numpy(), table.column(1).to_numpy(), entries(table, "units"), entries(table, "cosines"))


def _in_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[Scored]:
    for batch in batches:
        for start in range(0, batch.num_rows, _VECTORS):
            yield _scored(batch.slice(start, _VECTORS))


def _find_positives(anchors: Scored, k: int):
    """The best ``k`` vectors of each anchor's label in one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(anchors), k)
        for vectors in _in_steps(batches):
            for label in np.intersect1d(anchors.labels, vectors.labels):
                same = vectors.part(np.flatnonzero(vectors.labels == label))
                rows = np.flatnonzero(anchors.labels == label)
                for start in range(0, len(rows), _ANCHORS):
                    some = rows[start : start + _ANCHORS]
                    own = anchors.part(some)
                    highest = own.highest(same)
                    if (best.count[some] < k).any() and len(same) > 4 * k:
                        # Scoring those with the highest bounds first leaves few others that can still be better.
                        first = np.argpartition(-highest, k, axis=1)[:, : k + 1]
                        i, j = np.repeat(np.arange(len(own)), k + 1), first.ravel()
                        highest[i, j] = -np.inf
                        other = same.ids[j] != own.ids[i]
                        best.add(some[i[other]], own.scores(same, i[other], j[other]), same.ids[j[other]])
                    i, j = np.nonzero((highest >= best.worst[some, None].astype(np.float32)) & (highest > -np.inf))
                    i, j = (x[same.ids[j] != own.ids[i]] for x in (i, j))
                    best.add(some[i], own.scores(same, i, j), same.ids[j])
        best.settle()
        yield pa.RecordBatch.from_arrays([pa.array(anchors.ids[best.group]), pa.array(best.id), pa.array(best.score)],
                                         ["anchor_id", "positive_id", "positive_score"])

    return run


class Windows(NamedTuple):
    """The scores wanted for each positive; ``anchor`` is the anchor's place, in order."""

    anchor: np.ndarray
    positive: np.ndarray
    score: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _find_negatives(anchors: Scored, windows: Windows, k: int):
    """The best ``k`` vectors of other labels in each window in one task."""
    first = np.searchsorted(windows.anchor, np.arange(len(anchors) + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(windows.anchor), k)
        for vectors in _in_steps(batches):
            for start in range(0, len(anchors), _ANCHORS):
                stop = min(start + _ANCHORS, len(anchors))
                own, some = anchors.part(slice(start, stop)), slice(first[start], first[stop])
                # An anchor's windows are looked up together, from the least score that can still be among the first k.
                least, most = np.full(len(own), np.iinfo(np.int64).max), np.full(len(own), np.iinfo(np.int64).min)
                np.minimum.at(least, windows.anchor[some] - start, np.maximum(windows.low[some], best.worst[some]))
                np.maximum.at(most, windows.anchor[some] - start, windows.high[some])
                highest = own.highest(vectors)
                i, j = np.nonzero(highest >= least[:, None].astype(np.float32))
                overlap = own.lowest(vectors, i, j, highest[i, j]) <= most[i].astype(np.float32)
                overlap &= own.labels[i] != vectors.labels[j]
                i, j = i[overlap], j[overlap]
                score = own.scores(vectors, i, j)
                each = first[start + i + 1] - first[start + i]
                pair = np.repeat(np.arange(len(i)), each)
                window = first[start + i][pair] + np.arange(len(pair)) - np.repeat(np.cumsum(each) - each, each)
                inside = (windows.low[window] <= score[pair]) & (score[pair] <= windows.high[window])
                best.add(window[inside], score[pair[inside]], vectors.ids[j[pair[inside]]])
        group = best.settle().group
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (anchors.ids[windows.anchor[group]], windows.positive[group], windows.score[group], best.id, best.score)],
            ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return run


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
         scale: int = 256, block: int = 1 << 22) -> DataFrame:
    """The first ``negatives`` hard negatives for each anchor and each of its first ``positives`` positives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a
    condition on its rows. A score is the inner product of two vectors whose
    entries are ``floor(scale * x)``. Higher scores come first, ties go by
    smaller id. Positives are other rows of the anchor's label. A negative has
    another label and a score from ``low`` to ``high`` per cent of the
    positive's. Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id,
    positive_score, negative_score``.

    Rows without id, label or vector take no part, nor do vectors with an entry
    that is null or not finite, or with another length than most vectors, and
    none whose entries are so large that products exceed 64 bits. Of different
    rows with one id the smallest counts, and repeated rows count once. Other
    columns are ignored. ``block`` is the number of entries of the anchors
    that are sent to every task at once.
    """
    rows = in_units(vectors.select("vec_id", "label", is_anchor.alias("anchor"), "embedding").where(
        "vec_id is not null and label is not null"), scale)
    square = F.aggregate("units", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows, size = of_common_length(rows.where(square < _LONGEST))
    rows = saved(rows.groupBy("vec_id").agg(F.min(F.struct("label", "units", "anchor")).alias("r")).select("vec_id", "r.*"), "vectors")
    _, _, products = moments(rows, size)
    lengths, directions = np.linalg.eigh(products.astype(float))
    needed = np.cumsum(lengths[::-1]) < _COVERED * lengths.sum()
    references = directions[:, ::-1][:, : int(needed.sum()) + 1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units = entries(batch, "units").astype(float)
                cosines = units @ references / np.maximum(np.sqrt((units**2).sum(1)), 1)[:, None]
                yield pa.RecordBatch.from_arrays([*batch.columns, as_arrays(cosines.astype(np.float32))],
                                                 [*batch.schema.names, "cosines"])

    columns = "vec_id long, label long, units array<long>, anchor boolean, cosines array<float>"
    rows = saved(spread(rows.select("vec_id", F.col("label").cast("long"), "units", "anchor")).mapInArrow(measure, columns), "angles")
    chosen, compared = rows.where("anchor"), spread(rows.select("vec_id", "label", "units", "cosines"))
    blocks = -(-chosen.count() * size // block)
    found = []
    for number in range(blocks):
        part = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).orderBy("vec_id").toArrow().combine_chunks()
        if not part.num_rows:
            continue
        anchors = _scored(part.drop_columns("anchor").to_batches()[0])
        nearest = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
        pairs = (
            compared.mapInArrow(_find_positives(anchors, positives), "anchor_id long, positive_id long, positive_score long")
            .withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= positives).orderBy("anchor_id", "nth").toArrow()
        )
        anchor, positive, score = (pairs[c].to_numpy() for c in ("anchor_id", "positive_id", "positive_score"))
        windows = [np.searchsorted(anchors.ids, anchor), positive, score, -(-low * score // 100), high * score // 100]
        windows = Windows(*(column[windows[3] <= windows[4]] for column in windows))
        found.append(saved(compared.mapInArrow(_find_negatives(anchors, windows, negatives), _PAIRS_FOUND), "negatives"))
    if not found:
        found = [empty_frame(vectors.sparkSession, _PAIRS_FOUND)]
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(hardest)).where(
        F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
