"""Time conversions against Python's own time-zone rules, around both
daylight-saving changes of 2024 and across the year."""

import datetime as dt
import random
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from ledgerflow.functions.timestamps import local_wall_time, shifted

PARIS = ZoneInfo("Europe/Paris")


def instants(seed, n=400):
    rnd = random.Random(seed)
    edges = [dt.datetime(2024, 3, 31, 0, 30), dt.datetime(2024, 10, 27, 0, 30), dt.datetime(2024, 12, 31, 22, 30)]
    out = [e + dt.timedelta(minutes=15 * k) for e in edges for k in range(12)]
    out += [dt.datetime(2024, 1, 1) + dt.timedelta(seconds=rnd.randint(0, 366 * 86400), microseconds=rnd.randint(0, 10**6 - 1))
            for _ in range(n)]
    return out


def test_paris_wall_time_matches_zone_rules(spark):
    utc = instants(3)
    df = spark.createDataFrame([(t,) for t in utc], "t timestamp")
    got = [r.local for r in df.select(local_wall_time(F.col("t"), "Europe/Paris").alias("local")).collect()]
    want = [t.replace(tzinfo=dt.timezone.utc).astimezone(PARIS).replace(tzinfo=None) for t in utc]
    assert got == want


def test_fixed_shift_is_exactly_one_hour(spark):
    utc = instants(4)
    df = spark.createDataFrame([(t,) for t in utc], "t timestamp")
    got = [r.s for r in df.select(shifted(F.col("t"), 1).alias("s")).collect()]
    assert got == [t + dt.timedelta(hours=1) for t in utc]
