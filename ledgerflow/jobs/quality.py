"""Data-quality jobs over the tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import session
from ledgerflow.plans import quality as plan
from ledgerflow.plans import totals
from ledgerflow.plans.clean import clean_transactions
from ledgerflow.sources.tables import committed_table, load_table, spread


def duplicate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids repeated in the committed table."""
    session.use_utc(spark)
    return plan.duplicate_transactions(committed_table(spark, tables_dir))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: messages whose transaction time lags the broker by over an hour."""
    session.use_utc(spark)
    return plan.late_messages(spread(load_table(spark, tables_dir, "topic_messages")))


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, currency and transaction type: counts and total amount of the
    committed clean table."""
    session.use_utc(spark)
    return totals.daily_totals(committed_table(spark, tables_dir))


def latest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The committed table without repeated transactions (latest batch wins)."""
    session.use_utc(spark)
    landed = load_table(spark, tables_dir, "landed_rows")
    return plan.latest_transactions(landed, load_table(spark, tables_dir, "sink_log"))


def suspicious_amounts(spark: SparkSession, tables_dir: str, factor: float = 10.0) -> DataFrame:
    """Cleaned transactions far above the usual amount of their currency."""
    session.use_utc(spark)
    return plan.suspicious_amounts(clean_transactions(spread(load_table(spark, tables_dir, "topic_messages"))), factor)
