"""Vectors in whole units, so that sums and products over any number of rows are exact."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Whole numbers travel as limbs of 32 bits, the last one signed; these hold sums of products of 64-bit values.
_LIMBS = 5


def in_units(vectors: DataFrame, scale: int) -> DataFrame:
    """The rows with ``embedding`` replaced by ``units``, its entries times ``scale`` and rounded down.

    Vectors that are null, empty, or hold an entry that is null, not finite or
    beyond 64 bits are left out.
    """
    others = [c for c in vectors.columns if c != "embedding"]
    entry = F.col("embedding").cast("array<double>")
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale < float(1 << 63)))
    return vectors.select(*others, entry.alias("v")).where((F.size("v") > 0) & sound).select(
        *others, F.transform("v", lambda x: F.floor(x * scale)).alias("units"))


def of_common_length(vectors: DataFrame) -> tuple[DataFrame, int]:
    """The rows whose ``units`` have the commonest length, the greatest of equally common ones, and that length."""
    found = vectors.groupBy(F.size("units").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = found["size"] if found else 1
    return vectors.where(F.size("units") == size), size


def entries(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    values = batch.column(batch.schema.get_field_index(column))
    return values.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def as_arrays(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for whole numbers, exactly, as Python integers."""
    largest = math.prod(max(abs(int(m.max(initial=0))), abs(int(m.min(initial=0)))) for m in (a, b))
    if largest * a.shape[1] < 1 << 53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64).astype(object)
    return a.astype(object) @ b.astype(object)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the products of every two entries, an entry of 1 included, as limbs."""
    total = 0
    for batch in batches:
        if batch.num_rows:
            units = entries(batch, "units")
            units = np.column_stack([units, np.ones(len(units), np.int64)])
            total = total + _product(units.T, units)
    if isinstance(total, np.ndarray):
        size = len(total)
        rows = [(i * size + j, *((total[i, j] >> 32 * k) & 0xFFFFFFFF for k in range(_LIMBS - 1)), total[i, j] >> 32 * (_LIMBS - 1))
                for i in range(size) for j in range(i, size)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["cell", *[f"l{k}" for k in range(_LIMBS)]])


def moments(vectors: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, sums of ``units``, and sums of the products of every two entries, as Python integers.

    What reaches one process depends on the vectors' length alone.
    """
    limbs = [f"l{k}" for k in range(_LIMBS)]
    cells = vectors.select("units").mapInArrow(_moments, ", ".join(f"{c} long" for c in ["cell", *limbs])).groupBy("cell").agg(
        *[F.sum(c).alias(c) for c in limbs])
    full = np.zeros((size + 1, size + 1), object)
    for row in cells.collect():
        i, j = divmod(row["cell"], size + 1)
        full[i, j] = full[j, i] = sum(row[c] << 32 * k for k, c in enumerate(limbs))
    return full[size, size], full[size, :size], full[:size, :size]
