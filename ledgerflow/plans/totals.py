"""Daily totals of the clean table, in batch or over a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _measures() -> list:
    return [
        F.count(F.lit(1)).cast("long").alias("transactions"),
        F.count("montant").cast("long").alias("priced"),
        # Decimals add up to the same cents in any order.
        F.round(F.sum(F.col("montant").cast("decimal(20,6)")), 2).cast("double").alias("total"),
    ]


def daily_totals(clean: DataFrame, shift_hours: int = 1) -> DataFrame:
    """Per calendar day of the transaction time, currency and transaction type:
    rows, rows with an amount, and the total amount rounded to cents.

    Amounts are summed per currency, never across currencies. Rows without a
    time are left out. Few groups, so each task pre-aggregates its rows and
    only partial sums are shuffled. The clean table's times are shifted by
    ``shift_hours``, which is undone, so each transaction counts on its own day.

    Over a stream, use it with output mode ``update`` or ``complete``: the state
    holds one row for each group, and a late row still reaches its total.
    """
    own_time = F.col("date") - F.make_dt_interval(hours=F.lit(shift_hours))
    dated = clean.where(F.col("date").isNotNull()).withColumn("day", F.to_date(own_time))
    return dated.groupBy("day", "devise", "type_transaction").agg(*_measures())
