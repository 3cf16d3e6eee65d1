"""Mixing: targets against step-by-step resharing, and taken words near them."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import mixing


def reshare(sizes, share=1.5, weights=(3, 1, 2), most=2.0):
    """Hand out the total by weight; fix sources above their limit and hand out the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, targets, free = share * sum(sizes.values()), {}, set(order)
    while free:
        level = (total - sum(targets.values())) / sum(weight[s] for s in free)
        above = {s for s in free if level * weight[s] > most * sizes[s] + 1e-9}
        if not above:
            return targets | {s: level * weight[s] for s in free}
        targets |= {s: most * sizes[s] for s in above}
        free -= above
    return targets


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(0, 40), "en", rng.choice(["a", "b", "c", "é", None] + ["hot"] * 4), 0) for i in range(900)]
    return rows + [(1000, None, None, "b", None), (None, "x y", None, "tiny", None), (1001, "", "en", "void", 0)] + rows[:3]


def test_targets_and_taken_words(documents, rows, monkeypatch):
    monkeypatch.setattr(mixing, "_PER_BIN", 60)
    table = documents(rows).withColumn("key", F.lit("x")).withColumn("size", F.lit("y"))
    got = mixing.mix_sizes(table).collect()
    assert len(got) == len(rows)
    sizes = defaultdict(int)
    for r in rows:
        sizes[r[3]] += len((r[1] or "").split())
    targets = reshare(sizes)
    assert sum(r.taken for r in got) == pytest.approx(1.5 * sum(sizes.values()), rel=0.05)
    by_target = defaultdict(int)
    for r in got:
        assert r.taken in (0, r["size"], 2 * r["size"])
        by_target[r.source_size, round(r.target, 6)] += r.taken
    assert set(by_target) == {(sizes[s], round(t, 6)) for s, t in targets.items()}
    assert all(abs(taken - target) <= 60 for (_, target), taken in by_target.items())
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sizes(table.repartition(7)).collect()))


def test_mix_repeats_rows(documents, rows):
    table = documents(rows).withColumn("cut", F.lit(1))
    mixed = mixing.mix(table)
    assert mixed.columns == table.columns
    words = sum(len(r.text.split()) for r in mixed.collect())
    assert words == sum(r.taken for r in mixing.mix_sizes(table).collect())


def test_higher_quality_is_taken_more_often(documents):
    table = documents([(i, "w " * 10, None, "a" if i % 4 else "b", None) for i in range(4000)])
    quality = F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0)
    got = mixing.mix_sizes(table, share=0.4, quality=quality).collect()
    good = sum(r.taken for r in got if r.doc_id % 2 == 0)
    assert good > 1.5 * (sum(r.taken for r in got) - good)


def test_empty_table(documents):
    assert mixing.mix_sizes(documents([])).count() == 0 and mixing.mix(documents([])).count() == 0
