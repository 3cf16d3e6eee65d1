"""Daily totals: batch against stream, days before the shift, and late rows."""

import datetime as dt
from collections import Counter

from ledgerflow.plans.totals import daily_totals
from ledgerflow.schema import CLEAN
from ledgerflow.sources.tables import load_table
from ledgerflow.plans.clean import clean_transactions


def test_stream_totals_equal_batch_totals(spark, small_dir, tmp_path):
    rows = clean_transactions(load_table(spark, small_dir, "topic_messages"))
    src = str(tmp_path / "clean")
    rows.repartition(4).write.parquet(src)
    stream = spark.readStream.schema(CLEAN).option("maxFilesPerTrigger", 1).parquet(src)
    query = (
        daily_totals(stream)
        .writeStream.outputMode("complete").format("memory").queryName("totals_all")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination(300)
    got = Counter(map(tuple, spark.table("totals_all").collect()))
    assert got == Counter(map(tuple, daily_totals(rows).collect()))


def row(day, hour, amount):
    return ("tx", "achat", amount, "EUR", dt.datetime(2024, 3, day, hour), "p", "m", None, None, None,
            None, None, "a", None)


def test_late_rows_reach_their_total(spark, tmp_path):
    src = str(tmp_path / "clean")
    spark.createDataFrame([row(10, 12, 1.0), row(20, 12, 2.0)], CLEAN).coalesce(1).write.parquet(src)
    stream = spark.readStream.schema(CLEAN).option("maxFilesPerTrigger", 1).parquet(src)
    query = (
        daily_totals(stream)
        .writeStream.outputMode("update").format("memory").queryName("totals_late")
        .option("checkpointLocation", str(tmp_path / "cp")).start()
    )
    query.processAllAvailable()
    spark.createDataFrame([row(1, 12, 5.0), row(19, 12, 4.0)], CLEAN).coalesce(1).write.mode("append").parquet(src)
    query.processAllAvailable()
    query.processAllAvailable()
    query.stop()
    days = {(r.day, r.total) for r in spark.table("totals_late").collect()}
    assert (dt.date(2024, 3, 1), 5.0) in days
    assert (dt.date(2024, 3, 19), 4.0) in days


def test_last_hour_counts_on_its_own_day(spark):
    """A transaction of 23:30 is stored as 00:30 of the next day."""
    stored = ("tx", "achat", 0.1, "EUR", dt.datetime(2024, 3, 11, 0, 30), *row(1, 1, 1.0)[5:])
    totals = daily_totals(spark.createDataFrame([stored, stored, stored], CLEAN)).collect()
    assert [(r.day, r.total) for r in totals] == [(dt.date(2024, 3, 10), 0.3)]
