"""Jobs that hand on what has landed: to the bucket, as one compact table, to analysts, and to the people it is about."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import session
from ledgerflow.operators.tables import union_tables
from ledgerflow.plans import access
from ledgerflow.plans import publish as plan
from ledgerflow.plans.compact import compact
from ledgerflow.plans.share import without_personal_data
from ledgerflow.sources.tables import committed_table, load_table, spread


def publish_table(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Copy committed files the bucket lacks to ``dest`` (default: a new folder); report per file."""
    session.use_utc(spark)
    dest = dest or f"{session.new_folder(spark, 'publish')}/bucket"
    listing = load_table(spark, tables_dir, "bucket_objects")
    return plan.publish_table(spark, committed_table(spark, tables_dir), dest, listing)


def archive_table(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Publish missing and incomplete committed files to ``dest`` (default: a new folder), verify per-file
    counts, report, and write the offsets the next ingest starts from beside the report."""
    session.use_utc(spark)
    folder = session.new_folder(spark, "archive")
    return plan.archive_table(
        spark,
        committed_table(spark, tables_dir),
        dest or f"{folder}/bucket",
        listing=load_table(spark, tables_dir, "bucket_objects"),
        report_dir=f"{folder}/report",
        offset_log=load_table(spark, tables_dir, "offset_log"),
    )


def compact_landed_table(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Rewrite the committed files and those of the older layout at ``dest`` (default: a new folder) as one table
    of few large files for each month; return that table."""
    session.use_utc(spark)
    rows = union_tables(committed_table(spark, tables_dir), load_table(spark, tables_dir, "landed_rows_legacy"))
    return compact(rows, dest or f"{session.new_folder(spark, 'compact')}/table")


def share_without_personal_data(
    spark: SparkSession, tables_dir: str, secret: str | None = None, dest: str | None = None
) -> DataFrame:
    """Write the committed table without personal data to ``dest`` (default: a new folder) and return the copy.

    ``secret`` links a user's transactions across copies. It defaults to the
    environment variable ``LEDGERFLOW_SHARE_SECRET``; without that, a random
    one links them within this copy only.
    """
    session.use_utc(spark)
    secret = secret or os.environ.get("LEDGERFLOW_SHARE_SECRET") or secrets.token_hex(32)
    dest = dest or f"{session.new_folder(spark, 'share')}/table"
    without_personal_data(committed_table(spark, tables_dir), secret).write.mode("errorifexists").parquet(dest)
    return spark.read.parquet(dest)


def export_user(spark: SparkSession, tables_dir: str, user: str = "User7") -> DataFrame:
    """All that the topic and the landed files, committed or not, hold about one user."""
    session.use_utc(spark)
    landed = {"landed": load_table(spark, tables_dir, "landed_rows"), "legacy": load_table(spark, tables_dir, "landed_rows_legacy")}
    return access.export_user(spread(load_table(spark, tables_dir, "topic_messages")), landed, user)
