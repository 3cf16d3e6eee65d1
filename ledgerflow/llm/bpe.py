"""Byte-level BPE: vocabulary look-up by a minimal perfect hash, merging by a heap.

A text is split by the tokenizer's pattern. A piece that is itself in the
vocabulary is one token, found in a minimal perfect hash. Any other piece
starts as linked single bytes, and a heap gives the next pair to join.
Each distinct piece of a batch is looked up or merged once.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.bytes import SLICE_BYTES, mix, slices, spans_hash

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def joined(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings end to end, with their offsets."""
    offsets = np.zeros(len(pieces) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)), out=offsets[1:])
    return np.frombuffer(b"".join(pieces), np.uint8), offsets


class PerfectHash:
    """A minimal perfect hash from the keys of a vocabulary to ``0 .. n - 1`` (hash, displace, compress).

    Keys fall into small buckets; each bucket stores the first seed that sends
    its keys to free slots. Strings outside the vocabulary are told apart by
    the full hash kept in the slot and, in the end, by their bytes.
    """

    def __init__(self, keys: list[bytes]):
        self.keys = keys
        self.n = len(keys)
        hashes = self._hash(keys)
        self.n_buckets = max(1, self.n // 3)
        bucket = (hashes % np.uint64(self.n_buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if self.n else []
        self.seeds = np.zeros(self.n_buckets, np.uint64)
        self.slots = np.full(max(1, self.n), -1, np.int64)
        for group in sorted(groups, key=len, reverse=True):
            own, start = hashes[group], 0
            while True:
                seeds = np.arange(start, start + 64, dtype=np.uint64)
                spots = self._slot(own[None, :], seeds[:, None])
                fits = (self.slots[spots] < 0).all(1)
                if len(group) > 1:
                    fits &= (np.diff(np.sort(spots, 1), axis=1) > 0).all(1)
                if fits.any():
                    i = int(np.argmax(fits))
                    self.seeds[bucket[group[0]]] = seeds[i]
                    self.slots[spots[i]] = group
                    break
                start += 64

    @staticmethod
    def _hash(keys: list[bytes]) -> np.ndarray:
        data, offsets = joined(keys)
        return spans_hash(data, offsets[:-1], offsets[1:])

    def _slot(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mix(hashes + seeds * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(self.n)).astype(np.int64)

    def find(self, pieces: list[bytes]) -> list[int]:
        """The index of each piece among the keys, or -1."""
        if not self.n or not pieces:
            return [-1] * len(pieces)
        hashes = self._hash(pieces)
        seeds = self.seeds[(hashes % np.uint64(self.n_buckets)).astype(np.int64)]
        at = self.slots[self._slot(hashes, seeds)].tolist()
        return [i if self.keys[i] == piece else -1 for i, piece in zip(at, pieces)]


def merge(piece: bytes, ranks: dict[bytes, int], tail: int = 0, left: dict[bytes, int] | None = None) -> list[bytes]:
    """Split a piece into single bytes and join neighbours: always the pair of lowest rank, the leftmost of equals.

    The parts are a linked list in which ``end[i]`` is where the part at ``i``
    ends and the next one starts. The pairs wait in a heap, so a long piece
    takes ``n log n`` steps. The last ``tail`` bytes belong to the last part
    from the start. ``left`` tells the length of the left half where a joined
    string may only be made from one pair.
    """
    n = len(piece)
    get, push, pop = ranks.get, heapq.heappush, heapq.heappop
    end = list(range(1, n + 1))
    before = list(range(-1, n))
    last = n - 1 - tail
    end[last] = n
    heap = [(r, i, i + 2) for i in range(last - 1) if (r := get(piece[i : i + 2])) is not None]
    if last > 0 and (r := get(piece[last - 1 :])) is not None:
        heap.append((r, last - 1, n))
    heapq.heapify(heap)
    while heap:
        _, i, e = pop(heap)
        j = end[i]
        if j == 0 or j >= e or end[j] != e or (left and left[piece[i:e]] != j - i):
            continue  # a half has been joined with another part since, or this pair does not join
        end[i], end[j] = e, 0
        if e < n:
            before[e] = i
            r = get(piece[i : end[e]])
            if r is not None:
                push(heap, (r, i, end[e]))
        h = before[i]
        if h >= 0:
            r = get(piece[h:e])
            if r is not None:
                push(heap, (r, h, e))
    parts, i = [], 0
    while i < n:
        parts.append(piece[i : end[i]])
        i = end[i]
    return parts


class Tokenizer:
    """Encodes and decodes with the ranks of a byte-level vocabulary (token bytes in rank order need not be dense)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.split = regex.compile(pattern).findall
        self.ranks = ranks
        self.ids = list(ranks.values())
        self.table = PerfectHash(list(ranks))
        self.token = {i: t for t, i in ranks.items()}
        self.known = Remembered(lambda pieces: map(tuple, self.encode_pieces([p.encode() for p in pieces])))

    def merged(self, piece: bytes) -> list[int]:
        return [self.ranks[part] for part in merge(piece, self.ranks)]

    def encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        """The ids of each piece."""
        return [[self.ids[i]] if i >= 0 else self.merged(p) for i, p in zip(self.table.find(pieces), pieces)]


@lru_cache(maxsize=2)
def _tokenizer(ranks: bytes, pattern: str) -> Tokenizer:
    """One tokenizer for each worker process."""
    lines = (line.split() for line in ranks.splitlines() if line)
    return Tokenizer({base64.b64decode(token): int(rank) for token, rank in lines}, pattern)


class Remembered(dict):
    """Results for the pieces seen so far in this worker, all forgotten when they are too many."""

    def __init__(self, compute: Callable[[list[str]], Iterable], limit: int = 400_000):
        self.compute, self.limit = compute, limit

    def learn(self, pieces: set[str]) -> None:
        """Compute what is missing, so that every one of ``pieces`` can be looked up."""
        new = [p for p in pieces if p not in self]
        if len(self) + len(new) > self.limit:
            self.clear()
            new = list(pieces)
        self.update(zip(new, self.compute(new)))


def encode(docs: DataFrame, rank_file: str, pattern: str = PATTERN) -> DataFrame:
    """Encode each whole text by the ranks in ``rank_file``, without special tokens.

    Returns ``doc_id`` and ``ids`` (array of int; empty for a null or empty
    text). The rank file is read where the job is started and sent to the
    workers, under a megabyte. Other columns are ignored and repeated rows
    stay.
    """
    with open(rank_file, "rb") as file:
        ranks = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(ranks, pattern)
        known = tokenizer.known
        for batch in slices(batches, limit=SLICE_BYTES // 2):
            split = [tokenizer.split(text or "") for text in batch.column(1).to_pylist()]
            known.learn(set().union(*split))
            ids = [np.fromiter(chain.from_iterable(map(known.__getitem__, pieces)), np.int32) for pieces in split]
            offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Put the bytes of each row's ``ids`` together: all columns, and ``decoded`` (binary)."""
    with open(rank_file, "rb") as file:
        ranks = file.read()

    @F.pandas_udf("binary")
    def join(ids):
        token = _tokenizer(ranks, PATTERN).token
        return ids.map(lambda row: None if row is None else b"".join(map(token.__getitem__, row.tolist())))

    return encoded.withColumn("decoded", join("ids"))
