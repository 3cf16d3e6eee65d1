"""Allow and block rules for URLs, with a character language model for all others.

URLs that a rule decides teach two variable-order Markov models, one of allowed
URLs and one of blocked ones. A model predicts each byte from up to five before
it: the counts after a context are smoothed by those after the next shorter
one, as far as the context still brings new bytes (Witten and Bell). Any other
URL is judged by the difference of its log-likelihoods under the two models,
divided by its length, against a threshold that separates held-out URLs best.

The models are tables, one row for each string of six bytes in any URL. They
grow with the input, so they are joined, never held by one process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.bytes import buffer, slices
from ledgerflow.llm.storage import saved

#: Longest string that is counted: a byte and its context.
GRAM = 6
#: A string with more than this share of all places is sent to every task; at most 50,000 strings can have that.
_FREQUENT = 1 / 50_000
#: Scores are compared with thresholds in steps of this size, between -20 and 20.
_STEP = 0.005
_LEARN, _CHECK = "learned", "checked"


def host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z in lower case; empty without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, or null. A rule is a host, which covers its subdomains, and the start of a path."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        inside = (host == domain) | host.endswith(f".{domain}")
        fits = F.when(inside & path.startswith(slash + rest), F.lit(rule)).otherwise(fits)
    return fits


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each byte of a text, and its end, with the five bytes before it, as one number."""
    for batch in slices(batches):
        data, offsets = buffer(batch.column("text"))
        size = np.diff(offsets) + GRAM  # five zeros ahead, one after
        ends = np.cumsum(size)
        padded = np.zeros(ends[-1], np.int64)
        shift = np.repeat(ends - size + GRAM - 1 - offsets[:-1], np.diff(offsets))
        padded[np.arange(len(data)) + shift] = data
        code = np.zeros(len(padded) - GRAM + 1, np.int64)
        for i in range(GRAM):
            code = code << 8 | padded[i : i + len(code)]
        count = np.diff(offsets) + 1
        at = np.arange(count.sum()) + np.repeat(ends - size - (np.cumsum(count) - count), count)
        lists = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("id", "allowed", "part")), pa.ListArray.from_arrays(pa.array(lists), pa.array(code[at]))],
            ["id", "allowed", "part", "codes"])


def _likelihoods(counts: DataFrame) -> DataFrame:
    """For each string, how much likelier its last byte is among allowed URLs, as logarithms: by all, and by those to learn from.

    Shorter contexts come first. What follows one context are at most 256 strings, whatever the number of URLs.
    """
    models = [f"{who}_{of}" for who in ("allowed", "blocked") for of in ("all", _LEARN)]
    shorter = None
    for length in range(1, GRAM + 1):
        code = F.col("code").bitwiseAND((1 << 8 * length) - 1)
        level = counts if length == GRAM else counts.groupBy(code.alias("code")).agg(*[F.sum(m).alias(m) for m in models])
        after = Window.partitionBy(F.shiftright("code", 8))
        level = level.withColumns({f"total_{m}": F.sum(m).over(after) for m in models} | {
            f"kinds_{m}": F.sum((F.col(m) > 0).cast("int")).over(after) for m in models})
        if shorter is not None:
            level = level.withColumn("end", F.col("code").bitwiseAND((1 << 8 * (length - 1)) - 1)).join(shorter, "end")

        def smoothed(m: str) -> Column:
            before = F.lit(1 / 256) if length == 1 else F.col(f"p_{m}")
            total, kinds = F.col(f"total_{m}"), F.col(f"kinds_{m}")
            return F.when(total == 0, before).otherwise((F.col(m) + kinds * before) / (total + kinds))

        kept = ["code"] + (["uses"] if length == GRAM else [])
        level = level.select(*kept, *[smoothed(m).alias(f"p_{m}") for m in models])
        shorter = level.withColumnRenamed("code", "end")
    return level.select("code", "uses", *[F.log(F.col(f"p_allowed_{of}") / F.col(f"p_blocked_{of}")).alias(of) for of in ("all", _LEARN)])


def _scores(strings: DataFrame, model: DataFrame) -> DataFrame:
    """Mean difference of log-likelihoods for each text to judge: ``id, allowed, score``."""
    places = strings.select("id", "allowed", F.explode("codes").alias("code"))
    gain = F.when(F.col("allowed").isNull(), F.col("all")).otherwise(F.col(_LEARN)).alias("gain")
    total = model.agg(F.sum("uses")).first()[0] or 0
    frequent = model.where(F.col("uses") > total * _FREQUENT).select("code", "all", _LEARN)
    rare = model.where(F.col("uses") <= total * _FREQUENT).select("code", "all", _LEARN)
    parts = [
        places.join(F.broadcast(frequent), "code").select("id", "allowed", gain),
        places.join(F.broadcast(frequent.select("code")), "code", "left_anti").join(rare, "code").select("id", "allowed", gain),
    ]
    sums = [p.groupBy("id", "allowed").agg(F.sum("gain").alias("gain"), F.count("*").alias("n")) for p in parts]
    return sums[0].unionByName(sums[1]).groupBy("id", "allowed").agg((F.sum("gain") / F.sum("n")).alias("score"))


def _threshold(scores: DataFrame) -> float:
    """The score from which to allow, so that as few held-out URLs as possible are misjudged, both kinds weighing the same."""
    step = F.greatest(F.lit(-20.0), F.least(F.lit(20.0), F.col("score"))) / _STEP
    rows = scores.groupBy(F.floor(step).alias("step")).agg(
        F.count_if("allowed").alias("allowed"), F.count_if(~F.col("allowed")).alias("blocked")).orderBy("step").collect()
    allowed, blocked = (np.array([r[c] for r in rows], float) for c in ("allowed", "blocked"))
    if not allowed.sum() or not blocked.sum():
        return 0.0
    # Cut between steps: what lies below is blocked. Of equally good cuts the middle one is taken.
    lost = np.concatenate([[0], np.cumsum(allowed)]) / allowed.sum() + 1 - np.concatenate([[0], np.cumsum(blocked)]) / blocked.sum()
    best = np.flatnonzero(np.isclose(lost, lost.min()))
    steps = [r["step"] for r in rows]
    edges = [(a + 1 + b) / 2 for a, b in zip([steps[0] - 1, *steps], [*steps, steps[-1] + 1])]
    return edges[best[len(best) // 2]] * _STEP


def judge_urls(pages: DataFrame, rules: dict[str, str], held_out: int = 5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of each row.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest that fits
    decides. Where none fits, ``rule`` is null and the models decide by host,
    path and all that follows; ``score`` is above 0 for ``allow`` and below for
    ``block``, and null where a rule decides. All URLs with a rule are learned
    from; the threshold comes from one in ``held_out``, judged by models of the
    others, or is 0 where only one kind of URL has a rule.

    A null URL, or one without ``://``, has an empty host and path and is judged
    as an empty text. Repeated rows stay; other columns are ignored.
    """
    url = F.col("url")
    located = pages.select("page_id", "url", host(url).alias("host"), path(url).alias("path"))
    ruled = located.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    allowing = [rule for rule, verdict in rules.items() if verdict == "allow"]
    text = F.concat("host", F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)", 1), F.lit("")))
    ruled = ruled.withColumns({"allowed": F.when(F.col("rule").isNotNull(), F.col("rule").isin(allowing)), "text": text})

    # Equal texts are judged once. The number that stands for a text also decides whether it is held out.
    texts = ruled.select(F.xxhash64("text").alias("id"), "allowed", "text").distinct()
    part = F.when(F.pmod("id", F.lit(held_out)) == 0, _CHECK).otherwise(_LEARN).alias("part")
    strings = texts.select("id", "allowed", part, "text").mapInArrow(_strings, "id long, allowed boolean, part string, codes array<long>")
    strings = saved(strings, "url-strings")
    counted = {f"{who}_{of}": F.count_if(kind if of == "all" else kind & (F.col("part") == _LEARN))
               for who, kind in (("allowed", F.col("allowed")), ("blocked", ~F.col("allowed"))) for of in ("all", _LEARN)}
    counts = saved(strings.select("allowed", "part", F.explode("codes").alias("code")).groupBy("code").agg(
        F.count("*").alias("uses"), *[c.alias(name) for name, c in counted.items()]), "url-counts")
    model = saved(_likelihoods(counts), "url-model")
    scores = saved(_scores(strings.where(f"allowed is null or part = '{_CHECK}'"), model), "url-scores")
    threshold = _threshold(scores.where("allowed is not null"))

    by_model = scores.where("allowed is null").select("id", (F.col("score") - threshold).alias("score"))
    undecided = ruled.where("rule is null").withColumn("id", F.xxhash64("text")).join(by_model, "id")
    columns = ["page_id", "host", "path", "rule"]
    return ruled.where("rule is not null").select(
        *columns, F.when(F.col("allowed"), "allow").otherwise("block").alias("verdict"), F.lit(None).cast("double").alias("score")
    ).unionByName(undecided.select(*columns, F.when(F.col("score") >= 0, "allow").otherwise("block").alias("verdict"), "score"))
