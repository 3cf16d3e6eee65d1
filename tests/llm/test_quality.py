"""Factorisation machine: the linear-time identity, learning, and held-out accuracy."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerflow.llm import quality


def some_features(texts):
    return quality.features(pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string()), "n_chars": [None if t is None else len(t) for t in texts]}))


def test_margin_equals_sum_over_pairs():
    x = some_features(["one two three two", None, "", "$$$ é 12"])
    model = quality.FactorisationMachine(3, seed=1)
    model.weight = np.random.default_rng(2).normal(size=quality.N_FEATURES)
    model.bias = 0.3
    for row, margin in enumerate(model.margin(x)):
        part = slice(x.offsets[row], x.offsets[row + 1])
        i, v = x.index[part], x.value[part].astype(float)
        want = model.bias + model.weight[i] @ v
        want += sum(model.factor[i[a]] @ model.factor[i[b]] * v[a] * v[b] for a in range(len(i)) for b in range(a))
        assert abs(margin - want) < 1e-9


def test_learns_an_interaction():
    """Two words that are good alone and bad together (texts made up for the test)."""
    texts = ["alpha x", "beta x", "alpha beta", "gamma x"] * 30
    labels = np.array([1.0, 1.0, 0.0, 1.0] * 30)
    x = some_features(texts)
    rows = list(zip(np.split(x.index, x.offsets[1:-1]), np.split(x.value, x.offsets[1:-1])))
    scores = quality.FactorisationMachine().fit(rows, labels).score(x)
    assert ((scores > 0.5) == (labels > 0)).all()


def test_held_out_accuracy(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.train(docs, labels.where(~held_out))
    rows = quality.score(docs, model).where(held_out).join(labels, "doc_id").select("score", "quality").collect()
    right = [(r.score >= 0.3) == (r.quality == 1) for r in rows]
    assert len(right) > 500 and np.mean(right) > 0.98
    assert np.mean([r.score >= 0.3 for r in rows if r.quality == 1]) > 0.995


def test_odd_rows(documents):
    table = documents([(1, None), (None, "text"), (2, ""), (2, ""), (3, "y" * 100_000)]).withColumn("score", F.lit("x"))
    model = quality.train(table, table.select("doc_id", F.lit(None).cast("int").alias("quality")))
    assert [round(r.score, 3) for r in quality.score(table, model).collect()] == [0.5] * 5
    assert quality.keep_good(table, model).count() == 5 and quality.keep_good(table, model).columns == table.columns
    assert quality.score(table.limit(0), model).count() == 0
