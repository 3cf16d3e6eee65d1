"""Catching up after a stop: one new batch over the messages no committed batch covered.

Each attempt writes its rows to a folder of its own. One log row for each topic
partition then commits the batch, naming that folder and the offsets it holds.
Readers take the folders that the log names, so what a failed attempt left
behind stays invisible, and a rerun simply starts anew.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import session
from ledgerflow.operators.offsets import committed_ranges, uncovered
from ledgerflow.plans.clean import clean_transactions
from ledgerflow.schema import CLEAN_COLUMNS, DEFAULT_RULES, OFFSET_LOG, Rules

#: The log of this job: offsets as in the checkpoint's log, and the folder with the batch's rows.
BATCH_LOG = T.StructType([*OFFSET_LOG.fields, T.StructField("run", T.StringType())])


def batch_log(spark: SparkSession, path: str) -> DataFrame:
    """The batches committed so far; none if there is no log yet."""
    if session.exists(spark, path):
        return spark.read.schema(BATCH_LOG).parquet(path)
    return session.empty_frame(spark, BATCH_LOG)


def offset_spans(pending: DataFrame) -> DataFrame:
    """Per topic partition, the smallest and one past the largest pending offset.

    Offsets within a span that an older batch committed are skipped when the
    batch runs, so the span may safely cover them.
    """
    spans = pending.groupBy("topic", "partition").agg(
        F.min("offset").alias("start_offset"), (F.max("offset") + 1).alias("end_offset")
    )
    # Written down, the spans stay the same when messages arrive meanwhile, and Spark knows how few they are.
    path = f"{session.new_folder(pending.sparkSession, 'pending-offsets')}/spans"
    spans.write.parquet(path)
    return pending.sparkSession.read.schema(spans.schema).parquet(path)


def commit_batch(spans: DataFrame, batch_id: int, run: str, log_path: str) -> None:
    """Append the batch to the log, which makes its rows visible and its offsets done."""
    spans.select(
        F.lit(batch_id).cast("long").alias("batch_id"), "topic", "partition", "start_offset", "end_offset",
        F.lit(True).alias("committed"), F.current_timestamp().alias("logged_at"), F.lit(run).alias("run"),
    ).coalesce(1).write.mode("append").parquet(log_path)


def add_batch(
    log: DataFrame, pending: DataFrame, table_path: str, log_path: str, to_rows: Callable[[DataFrame], DataFrame]
) -> int | None:
    """Write what ``to_rows`` makes of the pending messages and commit it as the batch after the last one of ``log``.

    Returns the batch's id, or None if no message waits. Messages that arrive
    meanwhile are left to the next batch.
    """
    spans = offset_spans(pending)
    if spans.isEmpty():
        return None
    last = log.agg(F.max("batch_id")).first()[0]
    batch_id = 0 if last is None else int(last) + 1
    run = f"batch-{batch_id}-{uuid.uuid4().hex}"
    ends = spans.select("topic", "partition", "end_offset")
    planned = pending.join(ends, ["topic", "partition"]).where("offset < end_offset").drop("end_offset")
    to_rows(planned).write.mode("errorifexists").parquet(f"{table_path.rstrip('/')}/run={run}")
    commit_batch(spans, batch_id, run, log_path)
    return batch_id


def resume_ingest(
    spark: SparkSession,
    messages: DataFrame,
    offset_log: DataFrame,
    table_path: str,
    log_path: str,
    rules: Rules = DEFAULT_RULES,
) -> int | None:
    """Run one catch-up batch; returns its id, or None if nothing waits.

    ``offset_log`` is the checkpoint's existing log; this job appends to the log
    at ``log_path`` (the full log is the union). Offsets come from the logs,
    never from the table. Run one catch-up at a time.
    """
    log = offset_log.select(*OFFSET_LOG.fieldNames()).unionByName(batch_log(spark, log_path).drop("run"))
    pending = uncovered(messages, committed_ranges(log))
    return add_batch(log, pending, table_path, log_path, lambda planned: clean_transactions(planned, rules))


def committed_table(spark: SparkSession, table_path: str, log_path: str, batch_id: int | None = None) -> DataFrame:
    """Rows of the committed batches (of one batch if given)."""
    log = batch_log(spark, log_path)
    if batch_id is not None:
        log = log.where(F.col("batch_id") == batch_id)
    return spark.read.parquet(table_path).join(log.select("run"), "run", "left_semi").select(*CLEAN_COLUMNS)
