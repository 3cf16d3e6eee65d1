"""URL verdicts: rules against a plain version, the language models against plain counting, and their accuracy."""

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.url_filter import _likelihoods, _strings, host, judge_urls, path

RULES = {"good.org/": "allow", "good.org/ads": "block", "shop.example.com/": "block", "com/news/": "allow"}


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    tail = rest[end:]
    stop = min((tail.find(c) for c in "?#" if c in tail), default=len(tail))
    return "".join(c.lower() if c.isascii() else c for c in rest[:end]), tail[:stop]


def plain_rule(name, place):
    fits = [r for r in RULES for d, _, p in [r.partition("/")] if ("." + name).endswith("." + d) and place.startswith("/" + p)]
    return max(fits, key=len, default=None)


URLS = ["https://good.org/", "http://GOOD.org/ads/1", "https://www.good.org/a?b=/ads", "https://notgood.org/x", "https://good.org",
        "https://shop.example.com/news/1", "https://other.com/news/2#top", "https://É.COM/news/ü", "good.org/ads", "", None,
        "ftp://a://b/c", "https://good.org?x=1", "https://x.com/\nnews/", "HTTPS://good.org:80/ads", "://good.org/adsl", "https://" + "a" * 300_000 + ".com/news/x"]


def test_parts_and_rules(spark):
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    parts = table.select("page_id", host(F.col("url")).alias("h"), path(F.col("url")).alias("p")).collect()
    assert [(r.h, r.p) for r in parts] == [plain_parts(u) for u in URLS]
    out = {r.page_id: r for r in judge_urls(table.union(table.limit(1)), RULES).collect()}
    assert len(out) == len(URLS)
    for i, url in enumerate(URLS):
        rule = plain_rule(*plain_parts(url))
        assert (out[i].host, out[i].path, out[i].rule) == (*plain_parts(url), rule)
        assert out[i].verdict == RULES[rule] if rule else (out[i].verdict == "allow") == (out[i].score >= 0)


def plain_model(texts):
    """Chance of each byte after the five before it, from texts of one kind."""
    counts = defaultdict(Counter)
    for text in texts:
        data = bytes(5) + text.encode() + b"\0"
        for i in range(5, len(data)):
            for n in range(6):
                counts[data[i - n : i]][data[i]] += 1

    def chance(context, byte):
        before = chance(context[1:], byte) if context else 1 / 256
        seen = counts.get(context)
        return (seen[byte] + len(seen) * before) / (seen.total() + len(seen)) if seen else before

    return chance


def test_models_against_plain_counting(spark):
    allowed, blocked, open_ = ["banana", "bandana", "ananas"], ["cabana", "bnn"], ["nabana", ""]
    rows = [(i, kind, "learned", t) for i, (kind, t) in enumerate(
        [(True, t) for t in allowed] + [(False, t) for t in blocked] + [(None, t) for t in open_])]
    strings = spark.createDataFrame(rows, "id long, allowed boolean, part string, text string").mapInArrow(
        _strings, "id long, allowed boolean, part string, codes array<long>")
    counts = strings.select("allowed", F.explode("codes").alias("code")).groupBy("code").agg(
        F.count("*").alias("uses"), *[F.count_if(F.col("allowed") == kind).alias(f"{who}_{of}")
                                      for who, kind in (("allowed", True), ("blocked", False)) for of in ("all", "learned")])
    good, bad = plain_model(allowed), plain_model(blocked)
    found = _likelihoods(counts).collect()
    assert sum(r.uses for r in found) == sum(len(t) + 1 for _, _, _, t in rows)
    for r in found:
        data = r.code.to_bytes(6, "big")
        assert r["all"] == pytest.approx(math.log(good(data[:5], data[5]) / bad(data[:5], data[5])))


def test_judges_unseen_urls(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.1", "pages.parquet"))
    # The rules name two countries' pages on one domain; those of the other domain have the same languages in their paths.
    out = judge_urls(pages, {"example.org/fr/": "allow", "example.org/de/": "block"}).where("rule is null")
    seen = out.where("path like '/fr/%' or path like '/de/%'")
    right = seen.where("(path like '/fr/%') = (verdict = 'allow')").count()
    assert right >= 0.9 * seen.count() > 100


def test_few_or_no_urls(spark):
    table = spark.createDataFrame([(1, "https://a.net/"), (1, "https://a.net/"), (None, None)], "page_id long, url string")
    out = judge_urls(table, RULES).collect()
    assert len(out) == 3 and {r.verdict for r in out} == {"allow"} and {r.score for r in out} == {0.0}
    assert judge_urls(table, {}).count() == 3
    assert judge_urls(table.limit(0), RULES).count() == 0
