"""Failed payments hour by hour, while messages arrive.

A replayed message must count once, however late it comes, so each micro-batch
writes one short row for each payment: its place in the topic, its hour and
whether it failed. Rows of the same place are then one payment, whatever the
order and the division into batches.

The folder of a micro-batch is named after its number. Each sixteenth batch joins
the sixteen newest folders to one without repeats, each 256th those joined ones,
and so on, so readers always find few and large files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow import session
from ledgerflow.functions.codec import parse_transactions
from ledgerflow.schema import DEFAULT_RULES, Rules

#: Folders that are joined to one.
JOINED = 16
_PAYMENTS = "topic string, partition int, offset bigint, hour timestamp, failed boolean"


def payments(messages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The place of each payment in the topic, its hour, and whether it failed."""
    parsed = parse_transactions(messages, keep=("topic", "partition", "offset", "timestamp"))
    method = F.col(rules.payment_column)
    return parsed.where(method.isNotNull()).select(
        "topic", "partition", "offset", F.date_trunc("hour", "timestamp").alias("hour"),
        (method == rules.failed_payment).alias("failed"))


def _folders(spark: SparkSession, path: str, first: int = 0) -> list[tuple[int, int, str]]:
    """Finished folders of batches from ``first`` on, as first and last batch and name, without those that a joined one replaces."""
    found = []
    for name in session.list_names(spark, path):
        start, last, _ = name.split("-")
        if int(start) >= first and session.exists(spark, f"{path}/{name}/_SUCCESS"):
            found.append((int(start), int(last), name))
    found.sort(key=lambda f: (f[0], -f[1]))
    kept, covered = [], (-1, -1)
    for start, last, name in found:
        if last > covered[1] or (start, last) == covered:
            kept.append((start, last, name))
            covered = start, last
    return kept


def _read(spark: SparkSession, path: str, first: int = 0) -> DataFrame:
    """Each payment of the batches from ``first`` on, once."""
    folders = [f"{path}/{name}" for _, _, name in _folders(spark, path, first)]
    return spark.read.schema(_PAYMENTS).parquet(*folders).distinct() if folders else session.empty_frame(spark, _PAYMENTS)


def follow_failures(
    messages: DataFrame, path: str, checkpoint: str, rules: Rules = DEFAULT_RULES, available_now: bool = False
) -> StreamingQuery:
    """Keep the payments at ``path`` up to date with a stream of messages; ``hourly_failures`` reads them at any time.

    Folders that a joined one has replaced are deleted one joining later, when
    their readers are done, as far as this query has written them.
    """
    path = path.rstrip("/")
    replaced: dict[int, list[str]] = {}

    def write(rows: DataFrame, first: int, last: int) -> None:
        rows.write.parquet(session.created(f"{path}/{first}-{last}-{uuid.uuid4().hex[:12]}"))

    def add(batch: DataFrame, number: int) -> None:
        # A repeated batch adds the same rows again, which count once.
        spark, size = batch.sparkSession, JOINED
        write(payments(batch, rules), number, number)
        while (number + 1) % size == 0:
            first = number + 1 - size
            old = [f"{path}/{name}" for _, _, name in _folders(spark, path, first)]
            write(_read(spark, path, first).repartitionByRange("topic", "partition", "offset"), first, number)
            for folder in replaced.get(size, ()):
                if session.created_here(folder):
                    session.delete_created(spark, folder)
            replaced[size] = old
            size *= JOINED

    writer = messages.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def hourly_failures(spark: SparkSession, path: str) -> DataFrame:
    """Per hour with a payment: ``payments``, how many ``failed``, and their share."""
    hours = _read(spark, path.rstrip("/")).groupBy("hour").agg(F.count("*").alias("payments"), F.count_if("failed").alias("failed"))
    return hours.withColumn("failed_share", F.col("failed") / F.col("payments"))
