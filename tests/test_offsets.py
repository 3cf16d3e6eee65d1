"""The bucketed offset-range join against a brute-force check in Python."""

import random

from pyspark.sql import functions as F

from ledgerflow.operators.offsets import assign_batches, covered, uncovered
from ledgerflow.plans.checkpoint import restart_positions


def make_case(spark, seed):
    rnd = random.Random(seed)
    messages = []
    for p in range(3):
        for off in range(rnd.randint(0, 60)):
            messages += [("t", p, off)] * rnd.choice([1, 1, 1, 2])
    ranges, batch = [], 0
    for p in range(3):
        for _ in range(rnd.randint(0, 6)):
            start = rnd.randint(-5, 70)
            length = rnd.choice([0, 1, 3, 10, 40, 200])
            ranges.append((batch, "t", p, start, start + length, rnd.random() < 0.8))
            batch += 1
    m = spark.createDataFrame(messages, "topic string, partition int, offset bigint")
    r = spark.createDataFrame(
        ranges, "batch_id bigint, topic string, partition int, start_offset bigint, end_offset bigint, committed boolean"
    )
    return messages, ranges, m, r


def test_range_join_matches_brute_force(spark):
    for seed in range(8):
        messages, ranges, m, r = make_case(spark, seed)
        live = [x for x in ranges if x[5]]

        def hits(msg):
            return [x[0] for x in live if x[1] == msg[0] and x[2] == msg[1] and x[3] <= msg[2] < x[4]]

        committed = r.where("committed")
        expected_pairs = sorted((b, *msg) for msg in messages for b in hits(msg))
        got_pairs = sorted(
            (row.batch_id, row.topic, row.partition, row.offset) for row in assign_batches(m, committed).collect()
        )
        assert got_pairs == expected_pairs
        assert covered(m, committed).count() == sum(1 for msg in messages if hits(msg))
        assert uncovered(m, committed).count() == sum(1 for msg in messages if not hits(msg))

        positions = {(row.topic, row.partition): row for row in restart_positions(m, r).collect()}
        pairs = {(x[1], x[2]) for x in ranges} | {(x[0], x[1]) for x in messages}
        assert set(positions) == pairs
        for key, row in positions.items():
            ends = [x[4] for x in live if (x[1], x[2]) == key]
            assert row.resume_offset == (max(ends) if ends else None)
            assert row.pending_rows == sum(1 for msg in messages if (msg[0], msg[1]) == key and not hits(msg))


def test_empty_log_covers_nothing(spark):
    _, _, m, r = make_case(spark, 1)
    assert uncovered(m, r.where(F.lit(False))).count() == m.count()
