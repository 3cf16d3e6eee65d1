"""Starting anew after the ingest checkpoint was lost.

Without the checkpoint nobody knows which messages were read. So every message
that the topic still holds is cleaned again, and what the committed table lacks
is added to it as one batch, in the form that ``ledgerflow.plans.resume`` keeps:
the batch's log entry makes the rows visible and records how far the topic was
read. ``resume_ingest`` goes on from that log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.clean import clean_transactions
from ledgerflow.plans.resume import add_batch, batch_log, committed_table
from ledgerflow.schema import CLEAN_COLUMNS, DEFAULT_RULES, Rules

_ID = "id_transaction"


def _identity() -> Column:
    """What tells a transaction from others: its id or, without one, all columns. Nulls within it are equal."""
    return F.struct(_ID, *[F.when(F.col(_ID).isNull(), F.col(c)).alias(c) for c in CLEAN_COLUMNS if c != _ID])


def missing_transactions(cleaned: DataFrame, committed: DataFrame) -> DataFrame:
    """Distinct cleaned rows whose transaction the committed rows lack.

    Rows that share an id but differ elsewhere are all missing or all present.
    Copies are dropped within each task first, so an id that very many
    messages repeat is not gathered in one place.
    """
    present = committed.select(_identity().alias("identity")).distinct()
    rows = cleaned.select(*CLEAN_COLUMNS).distinct().withColumn("identity", _identity())
    return rows.join(present, "identity", "left_anti").select(*CLEAN_COLUMNS)


def recover_ingest(
    spark: SparkSession, messages: DataFrame, committed: DataFrame, table_path: str, log_path: str, rules: Rules = DEFAULT_RULES
) -> int | None:
    """Add every transaction that the topic holds and the table lacks; returns the batch's id, or None for an empty topic.

    ``committed`` is the table as it was when the checkpoint was lost. It stays
    as it is; added rows go to ``table_path`` and their log to ``log_path``, and
    ``recovered_table`` reads both together. Running it again adds nothing, and
    a run that failed leaves nothing that readers see.
    """
    log = batch_log(spark, log_path)
    present = recovered_table(spark, committed, table_path, log_path)
    return add_batch(log.drop("run"), messages, table_path, log_path,
                     lambda planned: missing_transactions(clean_transactions(planned, rules), present))


def recovered_table(spark: SparkSession, committed: DataFrame, table_path: str, log_path: str) -> DataFrame:
    """The table's old rows, and those that recovery and later batches added."""
    old = committed.select(*CLEAN_COLUMNS)
    if batch_log(spark, log_path).isEmpty():
        return old
    return old.unionByName(committed_table(spark, table_path, log_path))
