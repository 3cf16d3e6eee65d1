"""Live copies of the landing directory into the bucket."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerflow import session
from ledgerflow.plans.landing import LANDING_DIR, new_file_names
from ledgerflow.streaming.sinks import write_table_stream


def mirror_table(
    spark: SparkSession,
    src: str,
    dest: str,
    schema: T.StructType,
    checkpoint: str,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Backfill, then keep copying each new top-level Parquet file of ``src``.

    The file source lists the files present at the first start, then each new
    one; its checkpoint remembers what was copied, so nothing is copied twice.
    When ``src`` is a streaming sink's output, only files its commit log lists
    are copied.
    Subdirectories and hidden files are not read; changes and deletions of
    copied files are ignored. Rows keep the name of their file in
    ``source_file``.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    rows = reader.parquet(src).withColumn("source_file", F.col("_metadata.file_name"))
    ordered = rows.select("source_file", *[F.col(f"`{c}`") for c in schema.fieldNames()])
    return write_table_stream(ordered, dest, checkpoint, available_now=available_now)


def landed_files(rows: DataFrame) -> DataFrame:
    """The files that a stream of landed rows consists of: ``file_name`` and the ``path`` that holds its rows.

    Rows without a column ``file_name`` are known by the name of the file they are read from.
    """
    name = F.col("file_name") if "file_name" in rows.columns else F.col("_metadata.file_name")
    return rows.select(name.alias("file_name"), F.col("_metadata.file_path").alias("path"))


def mirror_from_events(
    events: DataFrame,
    files: DataFrame,
    read: Callable[[list[str]], DataFrame],
    dest: str,
    checkpoint: str,
    landing_dir: str = LANDING_DIR,
    available_now: bool = False,
) -> StreamingQuery:
    """Copy landed files named by a stream of file-system events, each once.

    A file counts when it is created in, or moved into, the top level of the
    landing directory. ``files`` is the stream of landed files (``landed_files``);
    a file is copied as soon as both its event and its rows are there, whichever
    comes first. Names that still lack one of the two wait in the query's
    state, a few bytes each, so a batch reads only the files that it copies.
    ``read`` gives the rows of some paths, tagged with ``file_name``. Read the
    copies with ``mirrored_rows``.
    """
    names = new_file_names(events, landing_dir).select("file_name").dropDuplicates(["file_name"])
    ready = files.dropDuplicates(["file_name", "path"]).join(names, "file_name")

    def copy(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            paths = [unquote(row.path) for row in batch.select("path").distinct().collect()]
            if paths:
                rows = read(paths)
                columns = [F.col(f"`{c}`") for c in rows.columns if c != "file_name"]
                tagged = rows.select(F.col("file_name").alias("source_file"), *columns, F.col("_metadata.file_path").alias("_path"))
                copied = batch.select(F.col("file_name").alias("source_file"), F.col("path").alias("_path"))
                tagged.join(copied, ["source_file", "_path"], "left_semi").drop("_path").write.parquet(
                    f"{dest.rstrip('/')}/copy-{batch_id}-{uuid.uuid4().hex[:12]}")
        finally:
            batch.unpersist()

    writer = ready.writeStream.foreachBatch(copy).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def mirrored_rows(spark: SparkSession, dest: str, schema: T.StructType) -> DataFrame:
    """What ``mirror_from_events`` has copied: ``source_file`` and the columns of ``schema`` but for ``file_name``.

    A batch that was interrupted runs again and writes a folder anew. Of each batch one finished folder counts.
    """
    finished = {}
    for name in sorted(session.list_names(spark, dest)):
        if name.startswith("copy-") and session.exists(spark, f"{dest.rstrip('/')}/{name}/_SUCCESS"):
            finished.setdefault(name.split("-")[1], f"{dest.rstrip('/')}/{name}")
    columns = T.StructType([T.StructField("source_file", T.StringType()), *[f for f in schema.fields if f.name != "file_name"]])
    return spark.read.schema(columns).parquet(*finished.values()) if finished else session.empty_frame(spark, columns)
