"""The landing directory: its files, its commit log and the bucket beside it.

All inputs are per-file facts except the landed rows, which are first reduced
to one count per file; every join below is then between per-file tables,
never between rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANDING_DIR = "/data/landing/"


def rows_per_file(landed: DataFrame) -> DataFrame:
    """Row count of each landed file, repeats counted, combined map-side."""
    return landed.groupBy("file_name").agg(F.count(F.lit(1)).cast("long").alias("row_count"))


def consistency(landed: DataFrame, sink_log: DataFrame) -> DataFrame:
    """Landed files against the commit log, one row per name in either.

    ``committed``: has rows and a log entry; ``uncommitted``: has rows but no
    entry, so log-following readers miss it; ``missing``: logged, no rows.
    """
    counts = rows_per_file(landed)
    logged = sink_log.select("file_name").distinct().withColumn("_logged", F.lit(True))
    both = counts.join(logged, "file_name", "full")
    has_rows = F.col("row_count").isNotNull()
    is_logged = F.col("_logged").isNotNull()
    return both.select(
        "file_name",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        is_logged.alias("committed"),
        F.when(has_rows & is_logged, "committed").when(has_rows, "uncommitted").otherwise("missing").alias("status"),
    )


def verification(committed: DataFrame, objects: DataFrame) -> DataFrame:
    """Committed files against the bucket listing, one row per name in either.

    ``missing``: no object; ``short`` / ``over``: fewer / more rows than the
    source; ``matched``: equal; ``orphan``: an object without a committed
    source. Reads only; writes and deletes nothing.
    """
    source = rows_per_file(committed).select(F.col("file_name").alias("name"), F.col("row_count").alias("source_rows"))
    dest = objects.select(F.col("object_name").alias("name"), F.col("row_count").cast("long").alias("dest_rows"))
    both = source.join(dest, "name", "full")
    s, d = F.col("source_rows"), F.col("dest_rows")
    status = (
        F.when(s.isNull(), "orphan")
        .when(d.isNull(), "missing")
        .when(d < s, "short")
        .when(d > s, "over")
        .otherwise("matched")
    )
    return both.select("name", "source_rows", "dest_rows", status.alias("status"))


def landing_name(path: Column, landing_dir: str = LANDING_DIR) -> Column:
    """The file name when ``path`` is a top-level visible Parquet file of the
    landing directory (case-sensitive ``.parquet``), else null."""
    name = F.substring(path, len(landing_dir) + 1, 1 << 30)
    ok = (
        path.startswith(F.lit(landing_dir))
        & ~name.contains("/")
        & ~name.startswith(".")
        & name.endswith(".parquet")
        & (F.length(name) > 0)
    )
    return F.when(ok, name)


def new_file_names(events: DataFrame, landing_dir: str = LANDING_DIR) -> DataFrame:
    """Qualifying file events: a created file, or a file moved into place.

    Directory events, modifications and deletions are ignored. Works on a
    table or a stream of events.
    """
    path = (
        F.when(F.col("event_type") == "created", F.col("src_path"))
        .when(F.col("event_type") == "moved", F.col("dest_path"))
    )
    named = events.where(~F.coalesce(F.col("is_directory"), F.lit(True))).select(
        landing_name(path, landing_dir).alias("file_name"), "event_time", "event_id"
    )
    return named.where(F.col("file_name").isNotNull())


def mirror_lag(events: DataFrame, landed: DataFrame, uploads: DataFrame, landing_dir: str = LANDING_DIR) -> DataFrame:
    """How long each mirrored file took to arrive whole in the bucket.

    The lag runs from the file's first event to the first upload with all of
    its rows; it is null while the file waits, and negative where the clocks
    differ by more. Files without landed rows are left out.
    """
    files = mirror_list(events, landing_dir).select("file_name", F.col("first_seen").alias("created_at")).join(
        rows_per_file(landed).withColumnRenamed("row_count", "source_rows"), "file_name")
    first = uploads.groupBy(F.col("object_name").alias("file_name"), F.col("row_count").cast("long").alias("source_rows")).agg(
        F.min("event_time").alias("matched_at"))
    lag = (F.unix_micros("matched_at") - F.unix_micros("created_at")) / F.lit(1e6)
    return files.join(first, ["file_name", "source_rows"], "left").select(
        "file_name", "created_at", "source_rows", "matched_at", lag.alias("lag_seconds"))


def mirror_list(events: DataFrame, landing_dir: str = LANDING_DIR) -> DataFrame:
    """Files the live mirror must copy: first sighting and number of events."""
    return new_file_names(events, landing_dir).groupBy("file_name").agg(
        F.min("event_time").alias("first_seen"), F.count(F.lit(1)).cast("long").alias("events")
    )
