"""Readers of Parquet tables: by commit log, by file listing, by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException, PySparkException

from ledgerflow import session


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` inside ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch scan over every core when it has fewer splits than cores.

    A Parquet row group is one split, so a table stored as a few large row
    groups would parse its JSON in a few tasks. A round-robin repartition then
    costs one shuffle of the raw rows and lets every core parse. A scan that
    already has at least as many splits as the session has cores (any large
    table) is returned unchanged: no shuffle is added.
    """
    if df.isStreaming:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except (AttributeError, NotImplementedError, PySparkException):
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        return df
    return df if splits >= cores else df.repartition(cores)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table directory as its commit log defines it.

    A directory written by a streaming file sink holds ``_spark_metadata``;
    Spark then reads exactly the committed files. Without a schema the schema
    comes from the file footers, and an empty directory raises; with one, an
    empty directory gives no rows.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def without_host(file: Column) -> Column:
    """A file's path from the root of its file system, however its scheme and host are written."""
    return F.regexp_replace(file, "^[^/:]+:(//[^/]*)?", "")


def read_files(spark: SparkSession, path: str, schema: T.StructType, pattern: str = "*.parquet") -> DataFrame:
    """Read every top-level ``*.parquet`` file of a directory, committed or not.

    The glob bypasses any commit log; subdirectories and other files are not
    read; a file lacking a column yields null for it, and a narrower stored
    type (a float amount of the older layout) is widened to the schema's, so
    files of both layouts read in one scan. No matching file gives an empty
    frame instead of an error.
    """
    # The glob also matches folders with such a name; their files lie one level deeper.
    depth = session.uri_path(spark, path).rstrip("/").count("/") + 1
    try:
        files = spark.read.schema(schema).parquet(f"{path.rstrip('/')}/{pattern}")
        return files.where(F.regexp_count(without_host(F.col("_metadata.file_path")), F.lit("/")) == depth)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return session.empty_frame(spark, schema)
        raise


def landed_directory(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The committed rows of a landing directory, each tagged with ``file_name``.

    Reads through the directory's commit log when it has one, so uncommitted
    files are never shipped; the name comes from the file's own metadata.
    """
    rows = read_table(spark, path, schema)
    return rows.select(F.col("_metadata.file_name").alias("file_name"), *[F.col(f"`{c}`") for c in rows.columns])


def committed_rows(landed: DataFrame, sink_log: DataFrame) -> DataFrame:
    """Rows of files the commit log lists; names compare exactly.

    A semi join: a log entry never repeats a row, and log entries without rows
    add nothing. The log side is one row per file, so adaptive execution can
    broadcast it once its real size is known.
    """
    return landed.join(sink_log.select("file_name"), "file_name", "left_semi")


def committed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The committed clean table of a tables folder (``landed_rows`` by ``sink_log``)."""
    return committed_rows(load_table(spark, tables_dir, "landed_rows"), load_table(spark, tables_dir, "sink_log"))


def landed_any_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows of the current and the older layout, aligned by name."""
    from ledgerflow.operators.tables import union_tables
    from ledgerflow.schema import LANDED

    current = load_table(spark, tables_dir, "landed_rows")
    legacy = load_table(spark, tables_dir, "landed_rows_legacy")
    return union_tables(current, legacy).select(*[F.col(f"`{c}`") for c in LANDED.fieldNames()])
