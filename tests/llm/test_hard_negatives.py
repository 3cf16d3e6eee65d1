"""Hard negatives against brute force."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.hard_negatives import mine

COLUMNS = "vec_id long, embedding array<double>, label int"


def plain(rows, is_anchor, k=5):
    """Expected results as tuples; ``rows`` are ``(id, vector, label)``."""
    units = {i: (np.floor(np.array(v, float) * 256).astype(np.int64), label) for i, v, label in rows}
    ids = np.array(sorted(units))
    matrix, labels = np.array([units[i][0] for i in ids]), np.array([units[i][1] for i in ids])
    out = []
    for anchor in filter(is_anchor, ids.tolist()):
        score = matrix @ units[anchor][0]
        order = [x for x in np.lexsort((ids, -score)) if ids[x] != anchor]
        for p in [x for x in order if labels[x] == units[anchor][1]][:k]:
            near = [x for x in order if labels[x] != units[anchor][1] and 80 * score[p] <= 100 * score[x] <= 100 * score[p]]
            out += [(anchor, ids[p], rank, ids[x], score[p], score[x]) for rank, x in enumerate(near[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [1 << 22, 300])
def test_against_brute_force(spark, block):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = []
    for i in range(900):
        spot = centres[i % 6] + 0.02 * rng.normal(size=8) if i % 3 else rng.normal(size=8)
        rows.append((i, (spot / np.linalg.norm(spot)).round(2 if i % 2 else 9).tolist(), int(rng.integers(4))))
    got = mine(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") % 20 == 0, block=block).collect()
    want = plain(rows, lambda i: i % 20 == 0)
    assert len(want) > 500 and sorted(map(tuple, got)) == want


def test_table(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    assert sorted(map(tuple, mine(table, F.col("vec_id") % 100 == 0).collect())) == plain(rows, lambda i: i % 100 == 0)


def test_ties_and_odd_rows(spark):
    rng = random.Random(6)
    rows = [(i, [float(rng.randrange(-1, 3)) for _ in range(3)], rng.randrange(3)) for i in range(120)]
    odd = [(200, None, 1), (210, [1.0, None, 1.0], 1), (220, [float("nan"), 1.0, 1.0], 1), (230, [1.0, 1.0, 1.0], None), (240, [], 1),
           (250, [1.0, 1.0], 1), (260, [1e30, 0.0, 0.0], 1), (None, [2.0, 2.0, 2.0], 1), rows[5], (rows[6][0], [99.0, 0.0, 0.0], 9)]
    table = spark.createDataFrame(rows + odd, COLUMNS).withColumn("anchor", F.lit("x")).withColumn("rank", F.lit(1))
    got = mine(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == plain(rows, lambda i: i % 10 == 0)
    ranks = defaultdict(list)
    for r in got:
        ranks[r.anchor_id, r.positive_id].append(r.rank)
    assert all(sorted(r) == list(range(1, len(r) + 1)) for r in ranks.values())
    assert mine(table.limit(0), F.lit(True)).count() == 0
    assert mine(table, F.lit(False)).count() == 0
    assert mine(table.where("vec_id < 3"), F.lit(True)).count() == len(plain(rows[:3], lambda i: True))
