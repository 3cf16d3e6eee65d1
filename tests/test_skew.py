"""Results stay exact when one key holds a third of the rows and the joins are
forced to shuffle, so adaptive execution splits the skewed partition."""

import datetime as dt
from contextlib import contextmanager

from ledgerflow.operators.offsets import assign_batches, committed_ranges
from ledgerflow.plans import landing
from ledgerflow.schema import LANDED
from ledgerflow.sources.tables import committed_rows

SHUFFLED = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def shuffled_joins(spark):
    before = {k: spark.conf.get(k, None) for k in SHUFFLED}
    for k, v in SHUFFLED.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def hot_landed(spark):
    rows = []
    for f in range(20):
        n = 2000 if f == 0 else 200
        rows += [(f"f{f}.parquet", f"tx-{f}-{i}", "achat", 1.0, "EUR", dt.datetime(2024, 1, 1), "p", "m",
                  None, None, None, None, None, "a", None) for i in range(n)]
    return spark.createDataFrame(rows, LANDED).repartition(8)


def final_plan(df):
    """The adaptive plan as it ran, after collecting through the frame itself."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_file_semi_join_and_counts_stay_exact(spark):
    landed = hot_landed(spark)
    log = spark.createDataFrame([(f"f{f}.parquet",) for f in range(0, 20, 2)], "file_name string")
    with shuffled_joins(spark):
        committed = committed_rows(landed, log)
        assert committed.count() == 2000 + 9 * 200
        plan = final_plan(committed)
        assert "SortMergeJoin(skew=true)" in plan
        counts = {r.file_name: r.row_count for r in landing.rows_per_file(committed).collect()}
        assert counts["f0.parquet"] == 2000 and len(counts) == 10


def test_hot_bucket_of_copies_in_the_range_join(spark):
    copies = [("t", 0, 5)] * 3000 + [("t", 0, o) for o in range(6000)]
    messages = spark.createDataFrame(copies, "topic string, partition int, offset bigint").repartition(8)
    ranges = spark.createDataFrame(
        [(b, "t", 0, 100 * b, 100 * (b + 1), True) for b in range(60)],
        "batch_id bigint, topic string, partition int, start_offset bigint, end_offset bigint, committed boolean",
    )
    with shuffled_joins(spark):
        per_batch = assign_batches(messages, committed_ranges(ranges)).groupBy("batch_id").count()
        got = {r.batch_id: r["count"] for r in per_batch.collect()}
    assert got[0] == 3100 and all(got[b] == 100 for b in range(1, 60))
