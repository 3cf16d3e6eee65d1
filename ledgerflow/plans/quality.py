"""Data-quality reports on the ingest: repeated transactions, late messages and suspicious amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import session
from ledgerflow.functions.codec import value_text
from ledgerflow.functions.timestamps import to_timestamp_strict
from ledgerflow.schema import CLEAN_COLUMNS, LANDED

ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"


def duplicate_transactions(committed: DataFrame) -> DataFrame:
    """Transaction ids that occur more than once in the committed table.

    Producer retries and replays land the same transaction again; the sink
    does not deduplicate. Per repeated id: ``copies`` (rows), ``files`` it
    appears in, and ``versions``, its distinct row contents, so exact copies
    (one version) stand apart from conflicting ones. Null ids are not
    transactions and are left out. Ids are counted first and the repeated ones
    written down, so that Spark knows their size and can broadcast them; only
    their rows are then compared, reduced map-side to one row per
    (id, content, file).
    """
    spark, ids = committed.sparkSession, f"{session.new_folder(committed.sparkSession, 'repeated-ids')}/ids"
    named = committed.where(F.col("id_transaction").isNotNull())
    named.groupBy("id_transaction").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id_transaction").write.parquet(ids)
    content = F.struct(*[F.col(c) for c in CLEAN_COLUMNS if c != "id_transaction"])
    per_version = (
        named.join(spark.read.parquet(ids), "id_transaction", "left_semi")
        .groupBy("id_transaction", content.alias("content"), "file_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_version.groupBy("id_transaction").agg(
        F.sum("n").cast("long").alias("copies"),
        F.count_distinct("file_name").cast("long").alias("files"),
        F.count_distinct("content").cast("long").alias("versions"),
    )


def message_lag(messages: DataFrame, zone: str = "Europe/Paris") -> DataFrame:
    """Per message: seconds from its transaction time to the broker timestamp.

    A zone-less transaction time is the producer's wall-clock time in
    ``zone``; a time with a zone designator is taken as given. Messages
    without a readable time have a null lag.
    """
    text = F.from_json(value_text("value"), "date string").getField("date")
    parsed = to_timestamp_strict(text)
    instant = F.when(text.rlike(ZONE_SUFFIX), parsed).otherwise(F.to_utc_timestamp(parsed, zone))
    lag = (F.unix_micros(F.col("timestamp")) - F.unix_micros(instant)) / F.lit(1e6)
    return messages.select("topic", "partition", "offset", lag.alias("lag_seconds"))


def late_messages(messages: DataFrame, threshold_seconds: float = 3600.0, zone: str = "Europe/Paris") -> DataFrame:
    """Per topic partition: how late transaction times reach the topic.

    ``dated_rows`` have a readable time, ``late_rows`` lag more than the
    threshold, with the largest and the mean lag in seconds. This sizes the
    watermark a windowed aggregate over ``date`` would need.
    """
    lag = message_lag(messages, zone)
    return lag.groupBy("topic", "partition").agg(
        F.count("lag_seconds").cast("long").alias("dated_rows"),
        F.count_if(F.col("lag_seconds") > F.lit(float(threshold_seconds))).cast("long").alias("late_rows"),
        F.max("lag_seconds").alias("max_lag_seconds"),
        F.avg("lag_seconds").alias("mean_lag_seconds"),
    )


def latest_transactions(landed: DataFrame, sink_log: DataFrame) -> DataFrame:
    """The committed table with one row per transaction id: the row from the
    latest committed batch wins; ties go to the greatest file name, then to
    the greatest row compared column by column in table order, nulls lowest.

    ``max`` keeps one candidate per id in each task before the shuffle, so
    an id repeated across a third of the table still costs one row per task,
    unlike a window that would gather all its copies in one task. Rows
    without an id are not transactions that can repeat and are kept as they
    are.
    """
    columns = LANDED.fieldNames()
    tagged = landed.join(sink_log.select("file_name", "batch_id"), "file_name", "inner")
    keyed = tagged.where(F.col("id_transaction").isNotNull())
    latest = keyed.groupBy("id_transaction").agg(
        F.max(F.struct("batch_id", "file_name", *[c for c in columns if c not in ("file_name", "id_transaction")])).alias("row")
    )
    unkeyed = tagged.where(F.col("id_transaction").isNull()).select(*columns)
    return latest.select("id_transaction", "row.*").select(*columns).unionByName(unkeyed)


def usual_amounts(amounts: DataFrame) -> DataFrame:
    """The exact median of ``montant`` per ``devise``; null is a currency of its own.

    Equal amounts are counted first. A sketch then gives a narrow band around
    each median, so only about one in 500 rows of a currency, as distinct
    amounts, is sorted in one task, however common the currency is.
    """
    band = F.percentile_approx("montant", F.array(F.lit(0.499), F.lit(0.501)), 10_000)
    bands = amounts.groupBy("devise").agg(band.alias("band"), F.count(F.lit(1)).alias("total"))
    counts = amounts.groupBy("devise", "montant").agg(F.count(F.lit(1)).alias("n"))
    placed = counts.alias("c").join(bands.alias("b"), F.col("c.devise").eqNullSafe(F.col("b.devise"))).select(
        "c.devise", "montant", "n", "band", "total")
    # All amounts below the band stand for one row; those above it do not matter.
    low = F.greatest("montant", F.col("band")[0])
    below = F.col("montant") < F.col("band")[0]
    near = placed.where(F.col("montant") <= F.col("band")[1]).groupBy("devise", "total", low.alias("montant"), below.alias("below")).agg(
        F.sum("n").alias("n"))
    running = F.sum("n").over(Window.partitionBy("devise").orderBy("montant", F.desc("below")))
    ranked = near.withColumn("through", running)
    middle = [F.min(F.when(F.col("through") >= rank, F.col("montant")))
              for rank in (F.floor((F.col("total") + 1) / 2), F.ceil((F.col("total") + 1) / 2))]
    return ranked.groupBy("devise").agg(((middle[0] + middle[1]) / 2).alias("usual_montant"))


def suspicious_amounts(clean: DataFrame, factor: float = 10.0) -> DataFrame:
    """Clean transactions whose amount is over ``factor`` times the median of their currency.

    Rows without an amount take no part; repeated rows count each time.
    """
    columns = ["id_transaction", "utilisateur_id_utilisateur", "date", "devise", "montant"]
    path = f"{session.new_folder(clean.sparkSession, 'amounts')}/amounts"
    # Written once, as each message would otherwise be parsed three times.
    clean.where(F.col("montant").isNotNull()).select(*columns).write.parquet(path)
    amounts = clean.sparkSession.read.parquet(path)
    usual = usual_amounts(amounts).withColumnRenamed("devise", "currency")
    return amounts.join(usual, F.col("devise").eqNullSafe(F.col("currency"))).where(
        F.col("montant") > F.lit(float(factor)) * F.col("usual_montant")).select(*columns, "usual_montant")
