"""Vectorised hashing over the UTF-8 bytes of many documents at once.

Arrow hands a string column over as one byte buffer with offsets. The
functions here work on that buffer, so a task handles a few megabytes of text
with a few dozen array operations, whatever the number of documents. All
hashes are integer arithmetic modulo 2**64 and give the same values on every
machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled in one go; bounds the memory of a task.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, or one longer document."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text))
        ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, null as empty, and the offset of each document in them."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def grams(data: np.ndarray, k: int) -> np.ndarray:
    """The rolling hash of each ``k`` consecutive bytes, by joining hashes of halves."""
    if len(data) < k:
        return np.zeros(0, np.uint64)
    power = _BYTE_VALUE[data]
    have, done, n = None, 0, 1
    while True:
        if k & n:
            if have is None:
                have, done = power, n
            else:  # have covers `done` bytes, followed by `n` more
                m = len(data) - done - n + 1
                have = have[:m] * np.uint64(pow(_BASE, n, 1 << 64)) + power[done : done + m]
                done += n
        if done == k:
            return have
        m = len(power) - n
        power = power[:m] * np.uint64(pow(_BASE, n, 1 << 64)) + power[n : n + m]
        n *= 2


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` hashes, the position of the smallest, the rightmost of equals.

    The upper 40 bits of the hashes are compared, so equal windows choose equal places.
    """
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    step = (1 << 24) - width  # windows whose hashes can be counted in the lower 24 bits
    if len(hashes) - width >= step:
        starts = range(0, len(hashes) - width + 1, step)
        return np.concatenate([window_minima(hashes[i : i + step + width - 1], width) + i for i in starts])
    low = np.uint64((1 << 24) - 1)
    least = (hashes & ~low) | (low - np.arange(len(hashes), dtype=np.uint64))
    n = 1
    while 2 * n <= width:
        least = np.minimum(least[:-n], least[n:])
        n *= 2
    if n < width:
        least = np.minimum(least[: n - width], least[width - n :])
    return (low - (least & low)).astype(np.int64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base."""
    out = np.ones(n, np.uint64)
    np.multiply.accumulate(np.full(max(0, n - 1), _BASE, np.uint64), out=out[1:])
    return out


_POWERS = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept from slice to slice."""
    if len(_POWERS.get("up", ())) < n:
        inverse = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
        inverse[0] = 1
        _POWERS.update(up=powers(n), down=np.multiply.accumulate(inverse))
    return _POWERS["up"][:n], _POWERS["down"][:n]


def spans_hash(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span, the same wherever the span stands."""
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:-1], out=total[1:])
    return mix((total[stops] - total[starts]) * down[starts] + (stops - starts).astype(np.uint64))


def _lowered() -> tuple[np.ndarray, np.ndarray]:
    """For each byte, its lower case (A to Z only) and whether it belongs to a word."""
    lower = np.arange(256, dtype=np.uint8)
    lower[ord("A") : ord("Z") + 1] += 32
    word = np.zeros(256, bool)
    word[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
    word[0x80:] = True
    return lower, word


_LOWER, _IN_WORD = _lowered()


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of each word: ASCII letters and digits, and all characters beyond ASCII."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    touching = cuts[inside[cuts] & inside[cuts + 1]]  # a word does not go on into the next document
    begins[touching] = ends[touching] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(offsets, starts, side="right") - 1


def word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of each word in lower case."""
    return spans_hash(_LOWER[data], starts, stops)
