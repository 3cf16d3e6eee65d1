"""Jobs over the landed rows, the commit log, the bucket listing and file events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import session
from ledgerflow.operators.tables import binary_order, preview
from ledgerflow.plans import landing as plan
from ledgerflow.schema import CLEAN_COLUMNS, LANDED
from ledgerflow.sources.tables import committed_table, landed_any_layout, load_table, read_files


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    session.use_utc(spark)
    return load_table(spark, tables_dir, name)


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table as its commit log defines it: committed files only."""
    session.use_utc(spark)
    return committed_table(spark, tables_dir)


def parquet_file_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with the given schema, whatever the commit log says."""
    session.use_utc(spark)
    return read_files(spark, tables_dir, LANDED, pattern="landed_rows.parquet")


def preview_clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100 committed rows, in no defined order."""
    session.use_utc(spark)
    return preview(committed_table(spark, tables_dir).select(*CLEAN_COLUMNS), 100)


def preview_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 100 committed rows by transaction id."""
    session.use_utc(spark)
    return preview(committed_table(spark, tables_dir).select(*CLEAN_COLUMNS), 100, [binary_order("id_transaction")])


def view_all_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row of both layouts, committed or not, aligned by name."""
    session.use_utc(spark)
    return landed_any_layout(spark, tables_dir)


def landing_consistency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files against the commit log."""
    return plan.consistency(_table(spark, tables_dir, "landed_rows"), _table(spark, tables_dir, "sink_log"))


def archive_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed files against the bucket listing, read-only."""
    session.use_utc(spark)
    return plan.verification(committed_table(spark, tables_dir), load_table(spark, tables_dir, "bucket_objects"))


def mirror_file_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files the live mirror must copy, from the landing directory's events."""
    return plan.mirror_list(_table(spark, tables_dir, "dir_events"))


def mirror_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mirrored file, the time from its creation to its first complete upload."""
    session.use_utc(spark)
    return plan.mirror_lag(
        load_table(spark, tables_dir, "dir_events"), landed_any_layout(spark, tables_dir),
        load_table(spark, tables_dir, "mirror_uploads"))
