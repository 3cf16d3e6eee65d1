"""What an ingest checkpoint's offset log says about the topic.

The offset log has one row per micro-batch and topic partition with the
offsets the batch read, ``[start_offset, end_offset)``, and whether its output
was committed. Messages are matched to ranges with the bucketed range join of
``ledgerflow.operators.offsets``; every aggregate below is a per-key count
that Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.filters import kept
from ledgerflow.operators.offsets import assign_batches, committed_ranges, uncovered
from ledgerflow.plans.clean import clean_transactions, parsed_flat
from ledgerflow.schema import DEFAULT_RULES, Rules

_POSITION = ("topic", "partition", "offset")


def batch_counts(messages: DataFrame, offset_log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per committed batch: messages its ranges hold and clean rows they give.

    Each message is parsed once for the keep flag, then joined to the ranges
    covering it. A committed batch whose ranges hold no message reports 0.
    """
    flags = parsed_flat(messages, keep=_POSITION).select(*_POSITION, kept(rules).alias("kept"))
    ranges = committed_ranges(offset_log)
    per_batch = (
        assign_batches(flags, ranges)
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("input_rows"), F.count_if("kept").alias("kept_rows"))
    )
    batches = ranges.select("batch_id").distinct()
    return batches.join(per_batch, "batch_id", "left").select(
        "batch_id",
        F.coalesce("input_rows", F.lit(0)).cast("long").alias("input_rows"),
        F.coalesce("kept_rows", F.lit(0)).cast("long").alias("kept_rows"),
    )


def pending_messages(messages: DataFrame, offset_log: DataFrame) -> DataFrame:
    """Messages no committed batch covered: what a restarted ingest reads.

    Batches planned but not committed do not count, so their messages are
    read again. Copies of a message stay copies.
    """
    return uncovered(messages, committed_ranges(offset_log))


def restart_positions(messages: DataFrame, offset_log: DataFrame) -> DataFrame:
    """Per topic partition: the offset a restart resumes from and what waits.

    ``resume_offset`` is the largest committed end offset (null if none);
    ``pending_rows`` counts the messages no committed range covers.
    """
    key = ["topic", "partition"]
    resume = committed_ranges(offset_log).groupBy(*key).agg(F.max("end_offset").alias("resume_offset"))
    logged = offset_log.select(*key).distinct()
    pending = pending_messages(messages.select(*_POSITION), offset_log).groupBy(*key).agg(
        F.count(F.lit(1)).alias("pending_rows")
    )
    seen = messages.select(*key).distinct()
    pairs = logged.unionByName(seen).distinct()
    return (
        pairs.join(resume, key, "left")
        .join(pending, key, "left")
        .select(
            "topic",
            "partition",
            F.col("resume_offset").cast("long"),
            F.coalesce("pending_rows", F.lit(0)).cast("long").alias("pending_rows"),
        )
    )


def resume_rows(messages: DataFrame, offset_log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The clean rows a restarted ingest adds: the clean job over pending messages."""
    return clean_transactions(pending_messages(messages, offset_log), rules)
