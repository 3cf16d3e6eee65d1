"""Document fingerprints by winnowing.

Every run of ``k`` bytes is hashed with a rolling hash, and each window of
``window`` consecutive hashes keeps its smallest, the rightmost of equals. Two
texts that share ``k + window - 1`` bytes therefore share a kept hash. A
fingerprint lists the kept hashes with their positions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.bytes import grams, mix, slices, window_minima

#: Stands for a null id.
_NO_ID = -(1 << 63)


class Fingerprint(NamedTuple):
    """Kept hashes (32 bits each) and the byte positions where their runs start."""

    hashes: np.ndarray
    positions: np.ndarray

    def __str__(self) -> str:
        """Twelve hex digits for each kept hash: the hash, and the distance to the kept position before."""
        pairs = np.zeros(len(self.hashes), [("hash", ">u4"), ("step", ">u2")])
        pairs["hash"] = self.hashes
        pairs["step"] = np.diff(self.positions, prepend=0)
        return pairs.tobytes().hex()

    def likeness(self, other: Fingerprint) -> float:
        """Share of common hashes among all distinct ones, from 0 to 1; two empty texts are alike."""
        mine, others = np.unique(self.hashes), np.unique(other.hashes)
        either = len(np.union1d(mine, others))
        return (len(mine) + len(others) - either) / either if either else 1.0


def fingerprint(text: str, k: int = 8, window: int = 16) -> Fingerprint:
    """The fingerprint of a whole text. A text with fewer than ``window`` runs is one window; one shorter than ``k``
    bytes is one run."""
    data = np.frombuffer(text.encode(), np.uint8)
    if not len(data):
        return Fingerprint(np.zeros(0, np.uint32), np.zeros(0, np.int64))
    hashes = mix(grams(data, min(k, len(data))))
    kept = window_minima(hashes, min(window, len(hashes)))
    kept = kept[np.append(True, kept[1:] != kept[:-1])]
    return Fingerprint((hashes[kept] >> np.uint64(32)).astype(np.uint32), kept)


def _in_order(docs: DataFrame, per_partition: int = 4) -> DataFrame:
    """Documents by descending id in ranges, each range followed by a copy of the first document of the next one.

    Only one bound and one id for each range pass through the driver.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = partitions * per_partition
    texts = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    bounds = texts.approxQuantile("doc", [i / n for i in range(1, n)], 0.2 / n) if n > 1 else []
    bounds = np.unique(np.array(bounds, np.float64)).astype(np.int64)

    def ranges(ids: np.ndarray) -> np.ndarray:
        return len(bounds) - np.searchsorted(bounds, ids)  # the largest ids are in range 0

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.table({"range": ranges(batch.column(0).to_numpy()), "doc": batch.column(0)})
            yield from found.group_by("range").aggregate([("doc", "max")]).rename_columns(["range", "doc"]).to_batches()

    firsts = texts.select("doc").mapInArrow(highest, "range long, doc long").groupBy("range").agg(F.max("doc")).collect()
    firsts = sorted(tuple(r) for r in firsts)
    ahead = {doc: firsts[i - 1][0] for i, (_, doc) in enumerate(firsts)}
    leading = np.array(list(ahead), np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            also = np.flatnonzero(np.isin(ids, leading))
            for rows, where, follows in ((batch, ranges(ids), False),
                                         (batch.take(pa.array(also)), [ahead[i] for i in ids[also].tolist()], True)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(where, pa.int64()), pa.array([follows] * rows.num_rows, pa.bool_()), *rows.columns],
                    ["range", "follows", "doc", "text"])

    return (
        texts.mapInArrow(place, "range long, follows boolean, doc long, text string")
        .repartition(partitions, "range")
        .sortWithinPartitions("range", "follows", F.desc("doc"), "text")
    )


def compare_with_edited(docs: DataFrame, k: int = 8, window: int = 16) -> DataFrame:
    """Fingerprint each text and an edited form of it, whose second half is the start of the next document.

    The next document is the one with the next smaller ``doc_id`` (null ids
    last, repeated ids by text); after the last comes the first. The last
    ``floor(n_chars / 2)`` characters give way to as many of the next
    document's, or to all it has. A null text is empty; other columns are
    ignored. Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in slices(batches):
            rows = []
            for place, follows, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                own = fingerprint(text, k, window)
                if last and last[0] == place and not last[1]:
                    _, _, last_id, last_text, last_own = last
                    half = len(last_text) // 2
                    edited = last_text[: len(last_text) - half] + text[:half]
                    changed = fingerprint(edited, k, window)
                    rows.append((None if last_id == _NO_ID else last_id, len(last_text), hashlib.sha256(edited.encode()).hexdigest(), str(last_own),
                                 str(changed), last_own.likeness(changed), last_own.likeness(own)))
                last = place, follows, doc_id, text, own
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    return _in_order(docs).mapInArrow(compare, schema)
