"""Table-level set operations and previews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Concatenate tables by column name, keeping duplicates.

    Missing columns are filled with null and differing numeric types widen
    (a float amount becomes double exactly). Column order follows the first
    table, then columns first seen in later ones.
    """
    if not dfs:
        raise ValueError("union_tables needs at least one table")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def preview(df: DataFrame, n: int = 100, order_by: list[Column] | None = None) -> DataFrame:
    """The first ``n`` rows: in no defined order, or by ``order_by`` when the
    preview must be repeatable. An ordered limit is a top-k per partition, then
    a single merge of at most ``n`` rows per partition."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def binary_order(column: str) -> Column:
    """Ascending binary UTF-8 order with nulls last."""
    return F.col(column).asc_nulls_last()
