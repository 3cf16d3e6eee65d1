"""Publishing the committed landed table to the bucket, and archiving it.

A destination folder holds two tables. ``rows`` has one folder for each run,
with the copied rows tagged ``source_file``. ``objects`` is the manifest: one
row for each file that a run copied completely. A run counts for a file only
once the manifest says so, hence rows of a failed run stay invisible, the next
run copies those files again, and runs at the same time never mix. Copying a
file anew replaces it for readers (``published_rows``) and deletes nothing.
Archiving adds a third table, ``archived``: what the source may now lose. Readers
of the source leave these files out (``remaining_rows``), deleted or not.
Work is planned on per-file counts; only the copy itself touches rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import session
from ledgerflow.plans.landing import rows_per_file
from ledgerflow.schema import CLEAN_COLUMNS
from ledgerflow.streaming.sinks import SINK_LOG_DIR

MANIFEST = "object_name string, row_count bigint, run string, published_at timestamp"
#: A file by name, or a path that may be deleted with all below it.
ARCHIVED = "file_name string, path string, archived_at timestamp"


class CopyMismatchError(RuntimeError):
    """Rows written for a file differ from the rows the file holds."""


def check_destination(spark: SparkSession, dest: str) -> None:
    """Refuse a destination written by a streaming sink: batch rows beside its
    commit log would be invisible to readers that follow the log."""
    if session.exists(spark, f"{dest.rstrip('/')}/{SINK_LOG_DIR}"):
        raise ValueError(f"{dest} holds a streaming commit log; publish to another folder")


def published_objects(spark: SparkSession, dest: str) -> DataFrame:
    """``object_name, row_count, run`` of each file in the destination, as last published."""
    manifest = f"{dest.rstrip('/')}/objects"
    if not session.exists(spark, manifest):
        return session.empty_frame(spark, "object_name string, row_count bigint, run string")
    newest = F.max(F.struct("published_at", "run", "row_count")).alias("newest")
    entries = spark.read.schema(MANIFEST).option("recursiveFileLookup", "true").parquet(manifest)
    return entries.groupBy("object_name").agg(newest).select("object_name", "newest.row_count", "newest.run")


def published_rows(spark: SparkSession, dest: str) -> DataFrame:
    """The rows of every published file, tagged ``source_file``."""
    objects = published_objects(spark, dest).select(F.col("object_name").alias("source_file"), "run")
    rows = spark.read.parquet(f"{dest.rstrip('/')}/rows")
    return rows.join(objects, ["source_file", "run"], "left_semi").select("source_file", *CLEAN_COLUMNS)


def present_objects(spark: SparkSession, dest: str, listing: DataFrame | None = None) -> DataFrame:
    """``(object_name, row_count)`` of what the destination holds; the manifest is newer than a listing."""
    published = published_objects(spark, dest).select("object_name", "row_count")
    if listing is None:
        return published
    listed = listing.groupBy("object_name").agg(F.max("row_count").cast("long").alias("listed"))
    return listed.join(published, "object_name", "full").select(
        "object_name", F.coalesce("row_count", "listed").alias("row_count"))


def copy_plan(committed: DataFrame, present: DataFrame, complete: bool = False) -> DataFrame:
    """Per committed file with rows: its count, the object already there, and whether to copy it.

    Missing files are copied; with ``complete``, so are those whose object has another row count.
    """
    counts = rows_per_file(committed).withColumnRenamed("row_count", "source_rows")
    objects = present.select(F.col("object_name").alias("file_name"), F.col("row_count").alias("rows_before"))
    copied = F.col("rows_before").isNull()
    if complete:
        copied = copied | (F.col("rows_before") != F.col("source_rows"))
    return counts.join(objects, "file_name", "left").withColumn("copied", copied)


def rows_to_copy(committed: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows of every file planned for copying, tagged ``source_file``."""
    rows = committed.join(plan.where("copied").select("file_name"), "file_name", "left_semi")
    return rows.select(F.col("file_name").alias("source_file"), *CLEAN_COLUMNS)


def copy_files(committed: DataFrame, plan: DataFrame, dest: str) -> DataFrame:
    """Copy the planned files in one run; returns the plan with ``written``, the rows found in the copy.

    Only the run's own folder is read back, and only complete files enter the manifest.
    """
    spark, dest = committed.sparkSession, dest.rstrip("/")
    if plan.where("copied").isEmpty():
        return plan.withColumn("written", F.lit(0).cast("long"))
    run = uuid.uuid4().hex
    folder = f"{dest}/rows/run={run}"
    # Rows of one file stay together, for tight row-group statistics. A local sort, no shuffle.
    rows_to_copy(committed, plan).sortWithinPartitions("source_file").write.mode("errorifexists").parquet(folder)
    written = spark.read.parquet(folder).groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("written"))
    result = _frozen(plan.join(written, "file_name", "left").withColumn("written", F.coalesce("written", F.lit(0))))
    done = result.where("copied and written = source_rows").select(
        F.col("file_name").alias("object_name"), F.col("written").alias("row_count"), F.lit(run).alias("run"),
        F.current_timestamp().alias("published_at"))
    done.coalesce(1).write.mode("errorifexists").parquet(f"{dest}/objects/{run}")
    return result


def _require_complete(result: DataFrame) -> None:
    if not result.where("copied and written != source_rows").isEmpty():
        raise CopyMismatchError("the copy lost or repeated rows of some files; they do not count as published")


def _frozen(df: DataFrame) -> DataFrame:
    """Materialise a small per-file plan in the reliable checkpoint folder, so
    it no longer depends on the destination it is about to change."""
    session.workspace(df.sparkSession)
    return df.checkpoint(eager=True)


def publish_table(
    spark: SparkSession, committed: DataFrame, dest: str, listing: DataFrame | None = None
) -> DataFrame:
    """Copy committed files not yet in the destination; keep the source.

    Returns one row per committed file with rows: ``rows_copied`` (0 when an
    object of that name existed, even a short one) and ``already_present``.
    A rerun copies nothing. A failed or partial copy raises.
    """
    check_destination(spark, dest)
    plan = _frozen(copy_plan(committed, present_objects(spark, dest, listing)))
    _require_complete(copy_files(committed, plan, dest))
    return plan.select(
        "file_name",
        F.when(F.col("copied"), F.col("source_rows")).otherwise(F.lit(0)).cast("long").alias("rows_copied"),
        (~F.col("copied")).alias("already_present"),
    )


def archived(spark: SparkSession, dest: str) -> DataFrame:
    """What was moved to ``dest``: ``file_name`` of each file, and each ``path`` that may be deleted, if it still exists."""
    entries = f"{dest.rstrip('/')}/archived"
    if not session.exists(spark, entries):
        return session.empty_frame(spark, ARCHIVED)
    return spark.read.schema(ARCHIVED).option("recursiveFileLookup", "true").parquet(entries)


def remaining_rows(committed: DataFrame, dest: str) -> DataFrame:
    """The rows of committed files that were not moved to ``dest``."""
    moved = archived(committed.sparkSession, dest).where("file_name is not null").select("file_name")
    return committed.join(moved, "file_name", "left_anti")


def _retire(files: DataFrame, paths: list[str], dest: str) -> None:
    """Note the files as archived and the paths as free to delete, in one write."""
    spark, now = files.sparkSession, F.current_timestamp().alias("archived_at")
    names = files.select("file_name", F.lit(None).cast("string").alias("path"), now)
    free = spark.range(1).select(F.lit(None).cast("string").alias("file_name"), F.explode(F.array(*map(F.lit, paths))).alias("path"), now)
    names.unionByName(free).coalesce(1).write.mode("errorifexists").parquet(f"{dest.rstrip('/')}/archived/{uuid.uuid4().hex}")


def archive_report(result: DataFrame) -> DataFrame:
    """Per file: source and destination counts before and after, and a match flag."""
    dest_rows = F.when(F.col("copied"), F.col("written")).otherwise(F.col("rows_before"))
    return result.select(
        "file_name",
        F.col("source_rows").cast("long"),
        F.coalesce(F.col("rows_before"), F.lit(0)).cast("long").alias("rows_before"),
        "copied",
        dest_rows.cast("long").alias("dest_rows"),
        (dest_rows == F.col("source_rows")).alias("matched"),
    )


def resume_offsets(offset_log: DataFrame) -> DataFrame:
    """Per topic partition, the offset a new ingest must start from."""
    committed = offset_log.where(F.coalesce(F.col("committed"), F.lit(False)))
    return committed.groupBy("topic", "partition").agg(F.max("end_offset").alias("start_offset"))


def assert_stopped(spark: SparkSession, table: str, checkpoint: str | None) -> None:
    """Refuse to archive a table a query of this session still writes, or whose
    checkpoint holds a planned batch that never committed."""
    for q in spark.streams.active if table else ():
        progress = q.lastProgress
        # A query without a report yet may write anywhere, this table included.
        if progress is None or table.rstrip("/") in str(progress["sink"]["description"]):
            raise RuntimeError(f"stop query {q.name or q.id} before archiving {table}")
    if checkpoint:
        offsets = {n for n in session.list_names(spark, f"{checkpoint}/offsets") if n.isdigit()}
        commits = {n for n in session.list_names(spark, f"{checkpoint}/commits") if n.isdigit()}
        if offsets - commits:
            raise RuntimeError(f"{checkpoint} holds an unfinished batch; stop the writer cleanly first")


def archive_table(
    spark: SparkSession,
    committed: DataFrame,
    dest: str,
    listing: DataFrame | None = None,
    report_dir: str | None = None,
    offset_log: DataFrame | None = None,
    purge: bool = False,
    source_files: list[str] | None = None,
    source_table: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Move the committed table to the bucket: publish, verify, then purge.

    Files that are missing, or whose object has another row count, are
    published whole; complete objects are not rewritten. The report (and,
    given the offset log, the offsets the next ingest starts from) is written
    to ``report_dir`` first; it must be a new folder, since nothing already
    there is replaced. A failed copy then raises, and nothing is purged.

    With ``purge``, when every file matches, the ``source_files``, the commit log of
    ``source_table`` and the ``checkpoint`` go together; it is an error if
    there is nothing to purge. They are first noted in the destination, from
    when on ``remaining_rows`` leaves the files out. What this process
    created is then deleted. If an earlier process created any of it, all of it
    stays for its owner to delete, as listed by ``archived``. The writer must
    have stopped: no query of this session writes ``source_table``, and
    ``checkpoint`` has no unfinished batch.
    """
    assert_stopped(spark, source_table or "", checkpoint)
    check_destination(spark, dest)
    doomed = []
    if purge:
        sink_log = f"{source_table.rstrip('/')}/{SINK_LOG_DIR}" if source_table else None
        doomed = [*(source_files or []), *(p for p in (sink_log, checkpoint) if p and session.exists(spark, p))]
        if not doomed:
            raise ValueError("nothing to purge: name the source files, the table or the checkpoint")
    plan = _frozen(copy_plan(committed, present_objects(spark, dest, listing), complete=True))
    result = copy_files(committed, plan, dest)
    report = archive_report(result)
    if report_dir:
        report.write.mode("errorifexists").parquet(f"{report_dir}/report")
        if offset_log is not None:
            resume_offsets(offset_log).write.mode("errorifexists").parquet(f"{report_dir}/restart_offsets")
    _require_complete(result)
    if doomed:
        _retire(result, doomed, dest)
    if all(map(session.created_here, doomed)):
        for path in doomed:
            session.delete_created(spark, path)
    return report
