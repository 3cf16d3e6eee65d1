"""The streaming ingest: topic to checkpointed Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.plans.clean import clean_transactions, rejected_messages
from ledgerflow.schema import DEFAULT_RULES, Rules
from ledgerflow.streaming.sinks import write_table_stream


def run_ingest(
    source: DataFrame,
    path: str,
    checkpoint: str,
    rules: Rules = DEFAULT_RULES,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Clean a stream of envelope rows into the Parquet table at ``path``.

    Each micro-batch is one narrow stage: parse, convert, shift, filter,
    project, write. A restart with the same checkpoint resumes after the last
    committed batch, so every surviving message lands exactly once.
    """
    return write_table_stream(
        clean_transactions(source, rules),
        path,
        checkpoint,
        available_now=available_now,
        processing_time=processing_time,
    )


def run_ingest_with_quarantine(
    source: DataFrame,
    path: str,
    quarantine: str,
    checkpoint_root: str,
    rules: Rules = DEFAULT_RULES,
    available_now: bool = False,
    processing_time: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Ingest into ``path`` and write every dropped message, with the rule that
    dropped it, into ``quarantine`` beside it.

    Two queries over the same source, each with its own checkpoint under
    ``checkpoint_root`` and its own commit log, so each output is exactly
    once on its own; together they hold every message once.
    """
    root = checkpoint_root.rstrip("/")
    clean = write_table_stream(
        clean_transactions(source, rules), path, f"{root}/clean",
        available_now=available_now, processing_time=processing_time,
    )
    dropped = write_table_stream(
        rejected_messages(source, rules), quarantine, f"{root}/quarantine",
        available_now=available_now, processing_time=processing_time,
    )
    return clean, dropped
