"""The message topic as a stream or a table.

With brokers given, this is Spark's Kafka source (the connector
``spark-sql-kafka-0-10`` must be on the classpath). Without, a directory of
Parquet files in the Kafka envelope layout stands in for the topic, so the
same downstream code runs offline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import session
from ledgerflow.schema import DEFAULT_TOPIC, ENVELOPE
from ledgerflow.sources.tables import without_host

_START_FILES = "ledgerflow-files-at-start"


def kafka_options(servers: str, topic: str, starting_offsets: str = "latest", **extra: str) -> dict[str, str]:
    """Options of Spark's Kafka source subscribed to exactly one topic."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting_offsets}
    opts.update(extra)
    return opts


def _files_at_start(spark: SparkSession, path: str, checkpoint: str) -> DataFrame:
    """The files that a 'latest' stream found at its first start, kept in its checkpoint."""
    mark = f"{checkpoint.rstrip('/')}/{_START_FILES}"
    if not session.exists(spark, mark):
        session.write_text(spark, mark, "\n".join(spark.read.schema(ENVELOPE).parquet(path).inputFiles()))
    return spark.read.text(mark).select(without_host(F.col("value")).alias("file"))


def read_topic(
    spark: SparkSession,
    servers: str | None = None,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "latest",
    path: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to one topic as an unbounded stream in the envelope layout.

    Offline (``path`` instead of ``servers``), ``'earliest'`` replays every
    envelope file; ``'latest'`` delivers only files that appear after the
    first start, whatever their times: the names present at that start are kept
    in ``checkpoint``, so a restart resumes where the query stopped. Only messages of ``topic`` are delivered.

    ``min_partitions`` sets how many tasks share each micro-batch: Kafka's
    ``minPartitions`` splits busy topic partitions; offline, the batch is
    spread round-robin. ``max_offsets_per_trigger`` (Kafka) and
    ``max_files_per_trigger`` (files) bound the size of one micro-batch.
    """
    if servers:
        extra = {"minPartitions": str(min_partitions)} if min_partitions else {}
        if max_offsets_per_trigger:
            extra["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
        options = kafka_options(servers, topic, starting_offsets, **extra)
        return spark.readStream.format("kafka").options(**options).load()
    if path is None:
        raise ValueError("give either Kafka servers or an envelope path")
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(path)
    if starting_offsets == "latest":
        if checkpoint is None:
            raise ValueError("a 'latest' file stream needs its checkpoint to remember the start")
        old = _files_at_start(spark, path, checkpoint)
        stream = stream.withColumn("file", without_host(F.col("_metadata.file_path"))).join(old, "file", "left_anti")
    elif starting_offsets != "earliest":
        raise ValueError("offline topics start at 'earliest' or 'latest'")
    stream = stream.where(F.col("topic") == F.lit(topic)).select(*ENVELOPE.fieldNames())
    return stream.repartition(int(min_partitions)) if min_partitions else stream


def read_topic_table(
    spark: SparkSession, path: str, servers: str | None = None, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """The messages of ``topic`` as a bounded table: a batch Kafka read or the envelope files."""
    if servers:
        return (
            spark.read.format("kafka")
            .options(**kafka_options(servers, topic, "earliest"))
            .option("endingOffsets", "latest")
            .load()
        )
    return spark.read.schema(ENVELOPE).parquet(path).where(F.col("topic") == F.lit(topic))
