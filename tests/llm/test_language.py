"""Context trees against a plain byte-by-byte coder, and held-out accuracy."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerflow.llm import language
from ledgerflow.llm.bytes import buffer


def plain_code_length(training, text, order):
    """Code one text after counting the contexts of another, byte by byte."""
    follow = {}
    data = b"\n" * order + training.encode()
    for i in range(order, len(data)):
        for length in range(order + 1):
            follow.setdefault(data[i - length : i], Counter())[data[i]] += 1
    bits, data = 0.0, b"\n" * order + text.encode()
    for i in range(order, len(data)):
        for length in range(order, -1, -1):
            seen = follow.get(data[i - length : i], {})
            total = sum(seen.values()) + len(seen)
            if data[i] in seen:
                bits -= math.log2(seen[data[i]] / total)
                break
            if seen:
                bits -= math.log2(len(seen) / total)
        else:
            bits += 8
    return bits


def trees_of(texts, order):
    counts = {}
    for name, text in texts.items():
        codes, _ = language._strings(*buffer(pa.array([text])), order + 1)
        found, n = np.unique(codes, return_counts=True)
        counts[name] = found, n.astype(float)
    return language.ContextTrees(order, counts)


def test_code_lengths():
    training = {"x": "the cat sat on the mat, the end", "y": "été à la plage où il fait chaud"}
    texts = ["the hat", "été chaud", "", "zzz\x00", "on the plage"]
    for order in (1, 2, 3):
        got = trees_of(training, order).measure(pa.array(texts))
        want = [[plain_code_length(t, text, order) for t in training.values()] for text in texts]
        assert np.allclose(got, want)


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    trees = language.train(docs.where(~held_out))
    rows = language.identify(docs.where(held_out), trees).join(docs, "doc_id").select("lang", "lang_pred").collect()
    assert len(rows) > 2000 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.98


def test_odd_rows(documents):
    table = documents([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 !?", "de"),
                       (5, "", "en"), (6, "Ω", None), (None, "the dog", "en"), (6, "Ω", None)]).withColumn("code", F.lit(1))
    got = {(r.doc_id, r.lang_pred) for r in language.identify(table, language.train(table)).collect()}
    assert {(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (None, "en")} <= got
    assert language.train(table.limit(0)) is None
    assert {r.lang_pred for r in language.identify(table, None).collect()} == {"und"}
