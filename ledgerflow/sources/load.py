"""Load for tests of the ingest: a topic's own messages, several times over."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.codec import parse_transactions, to_json_text
from ledgerflow.schema import ENVELOPE, TRANSACTION_FIELDS

#: Days between a message and its next repetition, so that those of one year do not overlap.
PERIOD = 366


def _new_id(*parts: Column) -> Column:
    """A transaction id in the producers' form, the same for the same parts."""
    digest = F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))
    groups = [(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)]
    return F.concat_ws("-", *[F.substring(digest, start, length) for start, length in groups])


def repeated_messages(topic: DataFrame, times: int = 2, seed: int = 0) -> DataFrame:
    """Each message of a topic table ``times`` times over, as new messages.

    Every repetition has offsets of its own, and lies ``PERIOD`` days after the
    one before. Transactions get new ids, so none looks like a producer's retry
    unless it was one: equal rows stay equal. Everything else stays as sent:
    amounts, places, gaps, and messages that hold no transaction.
    """
    last = topic.agg(F.max("offset").alias("last")).first()["last"]
    repetition = F.explode(F.sequence(F.lit(1), F.lit(times))).alias("repetition")
    kept = [c for c in ENVELOPE.fieldNames() if c != "value"]
    parsed = parse_transactions(
        topic.select(*kept, "value", repetition), keep=(*kept, F.col("value").alias("sent"), "repetition"))
    later = F.make_dt_interval(days=F.col("repetition") * PERIOD)
    new = parsed.withColumns({
        "id_transaction": F.when(
            F.col("id_transaction").isNotNull(), _new_id(F.lit(seed), F.col("repetition"), F.col("id_transaction"))),
        "date": F.col("date") + later,
    })
    holds_any = F.greatest(*[F.col(c).isNotNull() for c in TRANSACTION_FIELDS])
    return new.select(
        "key", F.when(holds_any, to_json_text(TRANSACTION_FIELDS).cast("binary")).otherwise(F.col("sent")).alias("value"),
        "topic", "partition", (F.col("offset") + F.col("repetition") * ((last or 0) + 1)).alias("offset"),
        (F.col("timestamp") + later).alias("timestamp"), "timestampType")
