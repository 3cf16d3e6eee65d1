"""Streaming sinks: a checkpointed Parquet table and the message topic.

A Parquet sink keeps a commit log, ``_spark_metadata``, beside its files;
readers of the directory see committed files only, and the checkpoint records
which source offsets each batch consumed. The two belong together: a new
checkpoint on a directory that already has a log would silently skip batch
ids the log holds, so that pairing is refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow import session
from ledgerflow.functions.codec import to_json_text
from ledgerflow.schema import DEFAULT_TOPIC

SINK_LOG_DIR = "_spark_metadata"


class SinkInUseError(RuntimeError):
    """The sink directory holds committed output that the checkpoint did not write."""


def _inside(child: str, parent: str) -> bool:
    child, parent = child.rstrip("/"), parent.rstrip("/")
    return child == parent or child.startswith(parent + "/")


def check_sink(spark: SparkSession, path: str, checkpoint: str) -> None:
    """Refuse a checkpoint inside the table, or a fresh one on a used table."""
    if _inside(checkpoint, path):
        raise ValueError("keep the checkpoint outside the table directory")
    sink_log = session.list_names(spark, f"{path.rstrip('/')}/{SINK_LOG_DIR}")
    used = any(n[0].isdigit() for n in sink_log)
    # A batch is planned in offsets/ before it is written, so a checkpoint is known as used even if its first batch
    # reached the table and the query stopped before noting that in commits/.
    fresh = not any(n[0].isdigit() for n in session.list_names(spark, f"{checkpoint.rstrip('/')}/offsets"))
    if used and fresh:
        raise SinkInUseError(f"{path} already holds committed output; resume with its own checkpoint")


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def write_table_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
    partition_by: tuple[str, ...] = (),
    query_name: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch to an unpartitioned (by default) Parquet table.

    Exactly once across restarts with the same checkpoint. ``available_now``
    processes everything available, in as many batches as the source limits
    allow, then stops.
    """
    check_sink(df.sparkSession, path, checkpoint)
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, processing_time).start(path)


def as_messages(df: DataFrame, topic: str = DEFAULT_TOPIC, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Rows as keyless JSON messages: ``key`` null, ``value`` UTF-8 JSON, ``topic``."""
    cols = tuple(columns) if columns else tuple(df.columns)
    return df.select(
        F.lit(None).cast("binary").alias("key"),
        to_json_text(cols).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )


def write_topic(
    df: DataFrame,
    topic: str = DEFAULT_TOPIC,
    servers: str | None = None,
    path: str | None = None,
    checkpoint: str | None = None,
    available_now: bool = False,
) -> StreamingQuery | None:
    """Publish message rows (``key``, ``value``, ``topic``) to a topic.

    With brokers, Spark's Kafka sink; offline, envelope Parquet files at
    ``path``. A stream needs a checkpoint, so a restart publishes nothing
    twice (the offline file sink is exactly once; Kafka's is at least once
    unless consumers read committed transactions). A batch frame is written
    once and ``None`` returned.
    """
    messages = df.select("key", "value", F.lit(topic).alias("topic"))
    if df.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming publish needs a checkpoint")
        if servers:
            writer = (
                messages.writeStream.format("kafka")
                .option("kafka.bootstrap.servers", servers)
                .option("topic", topic)
                .option("checkpointLocation", checkpoint)
            )
            return _trigger(writer, available_now, None).start()
        return write_table_stream(messages, path, checkpoint, available_now=available_now)
    if servers:
        messages.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    else:
        messages.write.mode("append").parquet(path)
    return None


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now query to finish, however long, unless ``timeout_s`` is given; raise its error, or on
    timeout."""
    finished = query.awaitTermination(timeout_s) if timeout_s is not None else query.awaitTermination() or True
    if not finished:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s} s")
    error = query.exception()
    if error is not None:
        raise error
