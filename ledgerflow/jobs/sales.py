"""Jobs on sales, refunds and failed payments over the tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import session
from ledgerflow.plans import sales as plan
from ledgerflow.sources.tables import committed_table, load_table, spread


def sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and currency: purchases, refunds and buyers, in total, by town, by product and by both."""
    session.use_utc(spark)
    return plan.sales_report(committed_table(spark, tables_dir))


def excess_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds by which a user has got back more than they ever paid."""
    session.use_utc(spark)
    return plan.excess_refunds(committed_table(spark, tables_dir))


def failed_payment_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each failed payment, and when the same user then paid, if within a day."""
    session.use_utc(spark)
    return plan.failed_payment_recovery(spread(load_table(spark, tables_dir, "topic_messages")))
