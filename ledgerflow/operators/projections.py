"""Projections of parsed transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.schema import flat_name


def flat_columns(schema: T.StructType) -> list[Column]:
    """One column per leaf: top-level fields as they are, struct leaves lifted.

    Leaves of a null struct are null. Leaves of ``details`` keep their name;
    other struct leaves become ``<struct>_<leaf>``.
    """
    cols: list[Column] = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StructType):
            cols += [
                F.col(f"`{f.name}`.`{leaf.name}`").alias(flat_name(f.name, leaf.name)) for leaf in f.dataType.fields
            ]
        else:
            cols.append(F.col(f"`{f.name}`"))
    return cols


def flatten_transactions(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project parsed transactions to the flat table, driven by the schema."""
    schema = T.StructType([f for f in df.schema.fields if f.name not in keep])
    return df.select(*[F.col(f"`{k}`") for k in keep], *flat_columns(schema))
