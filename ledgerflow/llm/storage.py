"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow import session

#: Whether Spark deletes the shuffle files of a query as soon as it ends, and not when the driver collects its garbage.
_DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    They read the table alone, so the shuffle files of the work go before the next step needs disk.
    """
    spark = df.sparkSession
    path = session.new_folder(spark, name)
    before = spark.conf.get(_DELETE_SHUFFLES, None)
    spark.conf.set(_DELETE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_DELETE_SHUFFLES)
        else:
            spark.conf.set(_DELETE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
