"""Jobs over the topic dump and the ingest checkpoint's offset log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import session
from ledgerflow.plans import checkpoint as plan
from ledgerflow.plans import recover, resume
from ledgerflow.schema import CLEAN
from ledgerflow.sources.tables import committed_table, load_table, spread


def _inputs(spark: SparkSession, tables_dir: str, parse: bool = True) -> tuple[DataFrame, DataFrame]:
    """The topic (spread over the cores when its values will be parsed) and the log."""
    session.use_utc(spark)
    topic = load_table(spark, tables_dir, "topic_messages")
    return (spread(topic) if parse else topic), load_table(spark, tables_dir, "offset_log")


def batch_ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committed micro-batch: messages read and clean rows produced."""
    return plan.batch_counts(*_inputs(spark, tables_dir))


def restart_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: where a restart resumes and how many messages wait."""
    return plan.restart_positions(*_inputs(spark, tables_dir, parse=False))


def resume_ingest_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the catch-up batch into a new table with its own log; return the
    clean rows it committed."""
    messages, offset_log = _inputs(spark, tables_dir)
    folder = session.new_folder(spark, "resume")
    table, log = f"{folder}/table", f"{folder}/offset_log"
    batch_id = resume.resume_ingest(spark, messages, offset_log, table, log)
    if batch_id is None:
        return session.empty_frame(spark, CLEAN)
    return resume.committed_table(spark, table, log, batch_id)


def recover_lost_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After the checkpoint was lost: add what the topic holds and the committed
    table lacks, with a new log to go on from; return the added rows."""
    session.use_utc(spark)
    messages = spread(load_table(spark, tables_dir, "topic_messages"))
    folder = session.new_folder(spark, "recover")
    table, log = f"{folder}/table", f"{folder}/offset_log"
    batch_id = recover.recover_ingest(spark, messages, committed_table(spark, tables_dir), table, log)
    if batch_id is None:
        return session.empty_frame(spark, CLEAN)
    return resume.committed_table(spark, table, log, batch_id)
