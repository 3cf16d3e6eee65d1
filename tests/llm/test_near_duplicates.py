"""Near-duplicates: signatures, components, and classes against all pairs."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm import near_duplicates as nd
from ledgerflow.llm.components import components


def similarity(a, b):
    """Weighted Jaccard similarity of five-word shingles, counted one by one."""
    def shingles(text):
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower())
        return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()
    x, y = shingles(a), shingles(b)
    return sum((x & y).values()) / max(1, sum((x | y).values()))


def classes_of(pairs, nodes):
    root = {n: n for n in nodes}
    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_signature_agreement_is_weighted_jaccard():
    rng = np.random.default_rng(1)
    element = np.arange(60, dtype=np.uint64)
    for _ in range(5):
        x, y = rng.choice([0, 0.4, 1, 2.5, 30], (2, 60))
        row, weight = np.repeat([0, 1], 60), np.concatenate([x, y])
        keep = weight > 0
        a, b = nd.dart_signatures(row[keep], np.tile(element, 2)[keep], weight[keep], 2, 4000)
        assert abs((a == b).mean() - np.minimum(x, y).sum() / np.maximum(x, y).sum()) < 0.04


def test_components(spark):
    rng = random.Random(2)
    links = [(rng.randint(0, 400), rng.randint(0, 400)) for _ in range(250)] + [(i, i + 1) for i in range(1000, 1060)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == classes_of(links, nodes)


def test_classes_match_all_pairs(documents):
    """Invented texts with edited copies of copies, so that classes form chains."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeé", k=4)) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(3, 120))) for _ in range(60)]
    for _ in range(140):
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    rows = list(enumerate(texts)) + [(900, None), (901, ""), (902, "..."), (903, "...!"), (904, "Abc"), (905, "abc!"), (3, texts[3])]
    pairs = [(a, b) for a, s in rows for b, t in rows if a < b and ((s or "") == (t or "") or similarity(s or "", t or "") >= 0.8)]
    table = documents(rows).withColumn("id", F.lit("x")).withColumn("node", F.lit("y"))
    got = nd.duplicate_classes(table).collect()
    want = classes_of(pairs, {a for a, _ in rows})
    assert len(got) == len(rows) and {r.doc_id: r.class_id for r in got} == want
    kept = nd.drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_common_bands_are_divided(documents, monkeypatch):
    """Near copies of one invented text, which share most bands, among few others."""
    monkeypatch.setattr(nd, "_SAMPLED", 1)
    found = []
    monkeypatch.setattr(nd, "_common_bands", lambda signed, f=nd._common_bands: found.append(f(signed)) or found[-1])
    text = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*text[: i % 200], f"x{i}", *text[i % 200 :]])) for i in range(400)]
    rows += [(1000 + i, " ".join(f"{i}y{j}" for j in range(20 + i))) for i in range(20)]
    got = {r.doc_id: r.class_id for r in nd.duplicate_classes(documents(rows)).collect()}
    assert found[0].count() > 0
    assert got == {i: 0 if i < 400 else i for i, _ in rows}


def test_odd_rows(documents):
    assert nd.duplicate_classes(documents([])).count() == 0 and nd.drop_near_duplicates(documents([])).count() == 0
    rows = [(None, "one two"), (None, "one two"), (None, "three four"), (5, "one two"), (5, "other text")]
    got = nd.duplicate_classes(documents(rows)).collect()
    assert sorted(r.class_id for r in got)[:4] == [5, 5, 5, 5] and len({r.class_id for r in got}) == 2
    assert nd.drop_near_duplicates(documents([(i, "the same text for all") for i in range(50)])).count() == 1


def test_near_copies_without_ids_are_dropped(documents):
    """Texts invented for the test: near copies among rows without ids, and one of a row with an id."""
    first, second = (" ".join(f"{c}{i}" for i in range(100)) for c in "ab")
    rows = [(None, first), (None, first + " more"), (None, first + " more"), (7, second), (None, second + " more"), (None, None), (None, "")]
    kept = [(r.doc_id, (r.text or "")[:2]) for r in nd.drop_near_duplicates(documents(rows)).collect()]
    assert sorted(kept, key=str) == [(7, "b0"), (None, ""), (None, "a0")]
