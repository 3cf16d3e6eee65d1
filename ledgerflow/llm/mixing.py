"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight
(Efraimidis and Spirakis): taking documents by ascending key is a weighted
sample. A source whose target exceeds its size first gives complete epochs,
each document once, and then the documents with the smallest keys until their
running total of words reaches what is left of the target.

The running total needs no global sort: keys are binned, whole bins are
summed, and only the bin in which the target falls is sorted. What remains is
one key for each source, so choosing documents is a comparison of each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import saved

#: Symbols that are rare in prose; their share lowers a document's weight.
SYMBOLS = "#$%&*|!<>{}[]\\^~=+_"
#: Documents that a bin of keys holds on average.
_PER_BIN = 20_000


def prose_share(text: Column) -> Column:
    """Quality weight from 0.05 to 1: the share of characters that are no symbols."""
    plain = F.try_divide(F.length(F.translate(text, SYMBOLS, "")), F.length(text))
    return F.greatest(F.coalesce(plain, F.lit(0.0)), F.lit(0.05))


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def sampling_key(seed: int, quality: Column) -> Column:
    """An exponential variate divided by the quality weight, the same in every run."""
    bits = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.col("text"), F.lit(seed)), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / quality


def source_targets(sizes: DataFrame, share: float, weights: tuple[int, ...], most: float) -> DataFrame:
    """Target words of each source from ``source, source_size`` (one row each).

    All targets together are ``share`` times all words. Sources in code point
    order, null last, take the weights in turn. A target stops at ``most``
    times its source, and the excess goes to the others by weight: every
    target is the smaller of its limit and its weight times one common level.
    """
    every = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    limit = most * F.col("source_size")
    by_limit = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, 0)
    left = share * F.sum("source_size").over(every) - (F.sum(limit).over(by_limit) - limit)
    others = F.sum("weight").over(every) - F.sum("weight").over(by_limit) + F.col("weight")
    leveled = weighted.withColumn("level", left / others)
    target = F.least(limit, F.max("level").over(every) * F.col("weight"))
    return leveled.select("source", "source_size", target.cast("double").alias("target"))


def _sized(docs: DataFrame, seed: int, quality: Column | None) -> DataFrame:
    weight = prose_share(F.col("text")) if quality is None else quality
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), sampling_key(seed, weight).alias("key"))


def _cuts(sized: DataFrame, share: float, weights: tuple[int, ...], most: float) -> DataFrame:
    """One row for each source: its size and target, complete epochs, and the largest key taken once more."""
    totals = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n"), F.avg("key").alias("mean_key"))
    targets = source_targets(totals.select("source", "source_size"), share, weights, most)
    sources = targets.alias("t").join(totals.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source"))).select(
        "t.source", "t.source_size", "t.target", "n", "mean_key",
        F.coalesce(F.floor(F.try_divide("t.target", "t.source_size")), F.lit(0)).alias("epochs"))
    sources = saved(sources.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-sources")

    bins = F.ceil(F.col("n") / _PER_BIN)
    place = F.least(F.floor((1 - F.exp(-F.col("key") / F.col("mean_key"))) * bins), bins - 1)
    binned = sized.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))).select(
        "s.source", "rest", "size", "key", place.alias("bin"))
    ahead = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    through = F.sum("words").over(ahead)
    last = (
        binned.groupBy("source", "rest", "bin").agg(F.sum("size").alias("words"))
        .select("source", "rest", "bin", (through - F.col("words")).alias("before"), through.alias("through"))
        .where("before <= rest and rest < through")
    )
    running = F.sum("size").over(Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, 0))
    within = binned.alias("d").join(
        last.alias("l"), F.col("d.source").eqNullSafe(F.col("l.source")) & (F.col("d.bin") == F.col("l.bin"))
    ).select("d.source", "d.rest", "size", "key", "before")
    # A document is taken if the total comes nearer to the target with it than without it.
    taken = within.withColumn("middle", F.col("before") + running - F.col("size") / 2).where("middle <= rest")
    exact = taken.groupBy("source").agg(F.max("key").alias("cut"))
    earlier = (
        binned.alias("d").join(last.alias("l"), F.col("d.source").eqNullSafe(F.col("l.source")) & (F.col("d.bin") < F.col("l.bin")))
        .groupBy("d.source").agg(F.max("key").alias("cut"))
    )
    cuts = exact.unionByName(earlier).groupBy("source").agg(F.max("cut").alias("cut"))
    cuts = sources.alias("s").join(cuts.alias("c"), F.col("s.source").eqNullSafe(F.col("c.source")), "left").select(
        "s.source", "source_size", "target", "epochs", F.coalesce("cut", F.lit(-1.0)).alias("cut"))
    # Once written, its size is known: Spark broadcasts it if it is small, and documents need no shuffle by source.
    return saved(cuts.coalesce(1), "mix-cuts")


def mix_sizes(docs: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (3, 1, 2), most: float = 2.0,
              seed: int = 0, quality: Column | None = None) -> DataFrame:
    """How many words the mix takes from each document: ``doc_id, size, source_size, target, taken``.

    ``quality`` is a positive weight for each row (default: ``prose_share``).
    A null text has no words; a null source is a source of its own; equal rows
    are taken together. Other columns are ignored.
    """
    sized = saved(_sized(docs, seed, quality), "mix-sizes")
    cuts = _cuts(sized, share, weights, most)
    times = F.col("epochs") + (F.col("key") <= F.col("cut")).cast("long")
    return sized.alias("d").join(cuts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"))


def mix(docs: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (3, 1, 2), most: float = 2.0,
        seed: int = 0, quality: Column | None = None) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, with the same columns.

    Documents without words have nothing to give and are left out.
    """
    weight = prose_share(F.col("text")) if quality is None else quality
    cuts = _cuts(saved(_sized(docs, seed, quality), "mix-sizes"), share, weights, most)
    times = F.col("c.epochs") + (sampling_key(seed, weight) <= F.col("c.cut")).cast("long")
    columns = [F.col("d")[name].alias(name) for name in docs.columns]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("d"), "source", "doc_id", "text")
    repeated = rows.join(cuts.alias("c"), rows["source"].eqNullSafe(F.col("c.source"))).where(word_count(F.col("text")) > 0)
    return repeated.select("d", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select(*columns)
