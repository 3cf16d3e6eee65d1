"""Many small landed files into one table of few large files for each month.

A destination holds ``tables``, with one folder for each run, and ``versions``,
with one row for each run whose row count was right. Readers take the newest
version, so a failed run changes nothing and a second run does not double the
table. The source files and earlier versions stay in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.schema import CLEAN, CLEAN_COLUMNS

COMPACTED = T.StructType([*CLEAN.fields, T.StructField("month", T.DateType())])


class RowCountError(RuntimeError):
    """The new table has another number of rows than its source."""


def compact(rows: DataFrame, dest: str) -> DataFrame:
    """Write the clean rows to ``dest`` as its newest version, by month of ``date``, and return that table.

    Rows without a date are kept, with a null month. Spark sizes the files: a
    month with many rows is split over several tasks, and small months share one.
    """
    spark, dest, run = rows.sparkSession, dest.rstrip("/"), uuid.uuid4().hex
    dated = rows.select(*CLEAN_COLUMNS, F.trunc("date", "month").alias("month"))
    dated.hint("rebalance", "month").write.partitionBy("month").mode("errorifexists").parquet(f"{dest}/tables/{run}")
    expected, found = rows.count(), spark.read.schema(COMPACTED).parquet(f"{dest}/tables/{run}").count()
    if found != expected:
        raise RowCountError(f"{found} rows written for {expected} source rows; the earlier table stays")
    version = spark.range(1).select(F.current_timestamp().alias("finished_at"), F.lit(run).alias("run"))
    version.write.mode("append").parquet(f"{dest}/versions")
    return compacted_table(spark, dest)


def compacted_table(spark: SparkSession, dest: str) -> DataFrame:
    """The newest version of the table at ``dest``."""
    dest = dest.rstrip("/")
    newest = spark.read.parquet(f"{dest}/versions").agg(F.max(F.struct("finished_at", "run"))["run"]).first()[0]
    return spark.read.schema(COMPACTED).parquet(f"{dest}/tables/{newest}")
