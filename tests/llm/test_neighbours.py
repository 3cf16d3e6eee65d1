"""Nearest neighbours against brute force."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import neighbours
from ledgerflow.llm.neighbours import chi_square, nearest


def brute_force(rows, k, every):
    good = {i: np.array(v, float) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in good:
        if q % every == 0:
            scores = sorted((-float(good[q] @ v), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
            out[q] = [(i, -s) for s, i in scores[:k]]
    return out


def test_chi_square():
    draws = (np.random.default_rng(1).normal(size=(100_000, 8)) ** 2).sum(1)
    for x in (2.0, 7.0, 15.0):
        assert abs(chi_square(np.array([x]), 8)[0] - (draws <= x).mean()) < 0.01


@pytest.mark.parametrize("options", [{}, {"per_region": 500, "block": 3000}])
def test_recall(spark, data_root, options):
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    want = brute_force([(r.vec_id, r.embedding) for r in table.collect()], 20, 20)
    got = {}
    for r in nearest(table, F.col("vec_id") % 20 == 0, **options).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got.keys() == want.keys() and all(len(g) == 20 for g in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.95 * 20 * len(want)


@pytest.mark.parametrize("shard", [8, 1000])
def test_odd_rows_and_ties(spark, shard):
    rng = random.Random(4)
    rows = [(i, [1.0, 2.0, 2.0]) for i in range(60)] + [(100 + i, [rng.random() for _ in range(3)]) for i in range(5)]
    rows += [(200, None), (220, [0.0, 0.0, 0.0]), (240, [1.0, None, 2.0]), (260, [float("nan"), 1.0, 1.0]), (280, []),
             (300, [float("inf"), 1.0, 1.0]), (320, [1.0, 2.0]), (321, [3.0, 1.0]), (None, [1.0, 1.0, 1.0]), rows[0]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("shard", F.lit("x"))
    want = brute_force([(r.vec_id, r.embedding) for r in table.collect()], 20, 20)
    got = {}
    for r in nearest(table, F.col("vec_id") % 20 == 0, per_region=shard).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, pytest.approx(r.score)))
    assert got == want
    assert nearest(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("per_region", [8192, 300])
def test_ties_among_many_vectors(spark, per_region):
    rng = np.random.default_rng(7)
    rows = [(int(i), v.astype(float).tolist()) for i, v in zip(rng.permutation(2000), rng.integers(0, 2, (2000, 16)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    want = brute_force(rows, 20, 20)
    got = {}
    for r in nearest(table, F.col("vec_id") % 20 == 0, per_region=per_region, confidence=0.999).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == want


def test_far_regions_are_left_out():
    """Once a query has found its neighbours, regions where none can be are not compared."""
    rng = np.random.default_rng(9)
    directions = rng.normal(size=(24, neighbours.DIRECTIONS))
    centres = np.linalg.qr(rng.normal(size=(24, 24)))[0]
    reach = neighbours._reach(0.9)
    compared = []
    for centre in centres:
        query = centres[:1] + 0.01 * rng.normal(size=(50, 24))
        near = 0.99  # the worst score that each query has found
        asked = neighbours.Queries(np.arange(50), query, query @ directions, np.zeros(50, int), np.full(50, near))
        vectors = centre + 0.01 * rng.normal(size=(200, 24))
        best = neighbours.Best(50, 20, float)
        compared.append(neighbours._search(1, np.arange(100, 300), vectors, vectors @ directions, asked, False, best, 1.1, reach))
    assert compared[0] == 50 * 200 and sum(compared[1:]) < 0.1 * 23 * 50 * 200
