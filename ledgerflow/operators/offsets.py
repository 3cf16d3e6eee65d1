"""Which messages a checkpoint's offset ranges cover.

A message (topic, partition, offset) is covered by an offset-log row of the
same topic and partition when ``start_offset <= offset < end_offset``. An
equi-join on (topic, partition) alone would pair every message of a partition
with every range of it. Instead both sides are cut into offset buckets of a
width equal to the mean range length: a range is listed under each bucket it
overlaps (about two rows per range) and a message under its one bucket, so the
join key (topic, partition, bucket) holds a bounded number of ranges and about
one batch of messages, and the range test is a cheap residual filter. The
range side is broadcast while its size is under the broadcast threshold and
sort-merge joined beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY = ["topic", "partition"]


def committed_ranges(offset_log: DataFrame) -> DataFrame:
    """Offset ranges of batches whose output was committed."""
    return offset_log.where(F.coalesce(F.col("committed"), F.lit(False))).select(
        "batch_id", *_KEY, "start_offset", "end_offset"
    )


def bucket_width(ranges: DataFrame) -> int:
    """Mean length of the non-empty ranges, at least one.

    One small aggregate over the offset log, run once, so both sides of the
    join bucket by the same literal.
    """
    length = F.col("end_offset") - F.col("start_offset")
    mean = ranges.where(length > 0).select(F.ceil(F.avg(length))).first()[0]
    return max(1, int(mean or 1))


def bucket_of(offset: Column, width: int) -> Column:
    """Integer bucket of an offset; monotone, so a range's buckets are the
    run from the bucket of its first offset to that of its last."""
    return F.call_function("div", offset, F.lit(width).cast("long"))


def bucketed_ranges(ranges: DataFrame, width: int) -> DataFrame:
    """One row per (range, bucket it overlaps); empty ranges list no bucket."""
    first = bucket_of(F.col("start_offset"), width)
    last = bucket_of(F.col("end_offset") - 1, width)
    return ranges.where(F.col("end_offset") > F.col("start_offset")).withColumn(
        "bucket", F.explode(F.sequence(first, last))
    )


def _range_join(messages: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    width = bucket_width(ranges)
    r = bucketed_ranges(ranges, width).select(
        F.col("batch_id").alias("_batch_id"),
        F.col("topic").alias("_topic"),
        F.col("partition").alias("_partition"),
        F.col("bucket").alias("_bucket"),
        F.col("start_offset").alias("_start"),
        F.col("end_offset").alias("_end"),
    )
    m = messages.withColumn("_bucket", bucket_of(F.col("offset"), width))
    cond = (
        (m["topic"] == r["_topic"])
        & (m["partition"] == r["_partition"])
        & (m["_bucket"] == r["_bucket"])
        & (m["offset"] >= r["_start"])
        & (m["offset"] < r["_end"])
    )
    return m.join(r, cond, how)


def uncovered(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Messages no range covers (left anti join); duplicates are kept."""
    return _range_join(messages, ranges, "left_anti").drop("_bucket")


def covered(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Messages some range covers (left semi join); duplicates are kept."""
    return _range_join(messages, ranges, "left_semi").drop("_bucket")


def assign_batches(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """One row per (message, range covering it), with the range's ``batch_id``."""
    joined = _range_join(messages, ranges, "inner")
    return joined.withColumn("batch_id", F.col("_batch_id")).drop(
        "_batch_id", "_topic", "_partition", "_bucket", "_start", "_end"
    )
