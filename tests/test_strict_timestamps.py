"""The strict ISO-8601 reader against Python's datetime on random texts,
valid and not. The texts are made up for this test."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from ledgerflow.functions.timestamps import to_timestamp_strict

FORM = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?)?$")


def expected(text):
    """The UTC wall-clock time ``text`` names, or None."""
    m = FORM.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                        int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def random_text(rnd):
    y, mo, d = rnd.randint(2020, 2026), rnd.randint(0, 13), rnd.randint(0, 32)
    text = f"{y:04d}-{mo:02d}-{d:02d}"
    if rnd.random() < 0.8:
        text += f"T{rnd.randint(0, 24):02d}:{rnd.randint(0, 60):02d}:{rnd.randint(0, 60):02d}"
        if rnd.random() < 0.6:
            text += "." + "".join(rnd.choice("0123456789") for _ in range(rnd.randint(1, 7)))
        text += rnd.choice(["", "", "Z", "+02:00", "-05:30", "+14:00"])
    return rnd.choice([text, text, text, text.replace("T", " "), text + " ", "x" + text])


def test_strict_reader_matches_python(spark):
    rnd = random.Random(11)
    texts = [random_text(rnd) for _ in range(2000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(to_timestamp_strict(F.col("t")).alias("ts")).collect()]
    want = [expected(t) for t in texts]
    mismatches = [(t, g, w) for t, g, w in zip(texts, got, want) if g != w]
    assert not mismatches, mismatches[:5]
    assert sum(w is not None for w in want) > 500
