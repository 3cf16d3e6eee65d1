"""Winnowing: the match guarantee, rightmost ties, and the edited texts."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm.fingerprints import compare_with_edited, fingerprint


def plain_winnow(hashes, window):
    kept = []
    for i in range(len(hashes) - window + 1):
        part = hashes[i : i + window]
        kept.append(i + max(j for j, h in enumerate(part) if h == min(part)))
    return sorted(set(kept))


def test_keeps_rightmost_minimum_of_each_window():
    from ledgerflow.llm.bytes import grams, mix

    rng = random.Random(3)
    text = "".join(rng.choices("ab", k=400))
    hashes = [int(h) >> 24 for h in mix(grams(np.frombuffer(text.encode(), np.uint8), 5))]
    assert fingerprint(text, 5, 9).positions.tolist() == plain_winnow(hashes, 9)


def test_texts_over_16_mib_are_covered_to_their_end():
    from ledgerflow.llm.bytes import window_minima

    n, window = (1 << 25) + 500, 48
    hashes = np.random.default_rng(6).integers(0, 1 << 63, n).astype(np.uint64)
    minima = window_minima(hashes, window)
    assert len(minima) == n - window + 1
    for start in (0, (1 << 24) - 300, (1 << 25) - 300, n - window - 300):
        part = [int(h) >> 24 for h in hashes[start : start + 300 + window]]
        plain = [start + i + max(range(window), key=lambda j: (-part[i + j], j)) for i in range(301)]
        assert minima[start : start + 301].tolist() == plain

    text = " ".join(map(str, range(2_400_000)))
    kept = fingerprint(text)
    assert len(text) > 1 << 24 and kept.positions[-1] > len(text) - 16 - window
    assert (np.diff(kept.positions) > 0).all()


def test_long_common_passages_share_a_hash():
    rng = random.Random(4)
    draw = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    for _ in range(50):
        common = draw(23)
        a, b = (fingerprint(draw(rng.randint(0, 300)) + common + draw(rng.randint(0, 300))) for _ in range(2))
        assert set(a.hashes.tolist()) & set(b.hashes.tolist())


def test_edited_texts_follow_descending_ids(documents):
    rng = random.Random(5)
    rows = [(i * 3, "".join(rng.choices("aé€𝄞 b", k=rng.randint(0, 90)))) for i in range(120)]
    rows += [(None, "no id"), (9, "a repeated id"), (400, None), (401, ""), (402, "x" * 30_000)]
    table = documents(rows).withColumn("range", F.lit(1)).withColumn("follows", F.lit(2))
    got = {(r.doc_id, r.n_chars, r.edited_sha256): r for r in compare_with_edited(table).collect()}
    order = sorted(((d, t or "") for d, t in rows), key=lambda r: (r[0] is None, -(r[0] or 0), r[1].encode()))
    assert len(got) == len(rows)
    for (doc, text), (_, following) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        row = got[doc, len(text), hashlib.sha256(edited.encode()).hexdigest()]
        assert row.fingerprint == str(fingerprint(text))
        assert row.edited_fingerprint == str(fingerprint(edited))
        assert row.near_next == (fingerprint(text).likeness(fingerprint(following)))
        assert row.near_edited == fingerprint(text).likeness(fingerprint(edited))
        if len(text[: len(text) - half].encode()) >= 23:
            assert row.near_edited > 0


def test_few_rows(documents):
    assert compare_with_edited(documents([])).count() == 0
    (row,) = compare_with_edited(documents([(1, "abcd")])).collect()
    assert row.edited_sha256 == hashlib.sha256(b"abab").hexdigest() and row.near_next == 1
