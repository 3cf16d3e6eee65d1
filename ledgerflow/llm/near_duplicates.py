"""Near-duplicate documents by DartMinHash.

A text is a weighted set: its shingles of five words, weighted by how often
they occur. Each element owns a region as high as its weight, along an endless
time axis. Darts fall on the regions, at places that depend on the element
alone, and each dart names one of ``k`` coordinates. A text keeps the earliest
dart of each coordinate. Two texts agree in a coordinate with a probability
equal to their weighted Jaccard similarity, at a cost in proportion to the
text's length, not to its length times ``k``.

Coordinates are joined to bands. Texts that share a band are compared by their
whole shingles, so every link is exact; what the bands miss is a pair at the
threshold once in ten thousand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.bytes import buffer, mix, slices, word_hashes, words
from ledgerflow.llm.components import components
from ledgerflow.llm.storage import saved

BANDS, ROWS = 24, 5
SHINGLE = 5
#: One text in so many is read first, to find common bands; parts in which these are numbered.
_SAMPLED, _PARTS = 32, 64
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: A 64-bit value below the n-th bound stands for fewer than n darts: the Poisson distribution of mean 1.
_POISSON = np.array([min((1 << 64) - 1, int((1 << 64) * sum(math.exp(-1) / math.factorial(j) for j in range(n + 1))))
                     for n in range(12)], np.uint64)
_NEVER = np.uint64((1 << 64) - 1)


def weighted_shingles(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, ...]:
    """Text, hash (44 bits) and number of occurrences of each distinct shingle; a shorter text is one shingle."""
    starts, stops, row = words(data, offsets)
    hashes = word_hashes(data, starts, stops)
    joined = np.zeros(max(0, len(row) - size + 1), np.uint64)
    for i in range(size):
        joined = joined * _STEP + hashes[i : i + len(joined)]
    whole = row[: len(joined)] == row[size - 1 :] if len(joined) else np.zeros(0, bool)
    count = np.bincount(row, minlength=len(offsets) - 1)
    short = (count[row] < size) if len(row) else np.zeros(0, bool)
    place = np.arange(len(row)) - (np.cumsum(count) - count)[row]
    parts = np.zeros(len(offsets) - 1, np.uint64)
    np.add.at(parts, row[short], mix(hashes[short] + place[short].astype(np.uint64)))
    few = np.flatnonzero((count > 0) & (count < size))
    rows = np.concatenate([row[: len(joined)][whole], few]).astype(np.uint64)
    packed = (rows << np.uint64(44)) | (mix(np.concatenate([joined[whole], parts[few]])) >> np.uint64(20))
    packed, times = np.unique(packed, return_counts=True)
    return (packed >> np.uint64(44)).astype(np.int64), packed & np.uint64((1 << 44) - 1), times.astype(float)


def dart_signatures(row: np.ndarray, element: np.ndarray, weight: np.ndarray, n: int, k: int) -> np.ndarray:
    """The earliest dart of each of ``k`` coordinates for each of ``n`` weighted sets.

    A region is cut into cells of height 1, the topmost one lower, and of one
    unit of time. Each full cell gets a Poisson number of darts. Time goes on
    until every coordinate of a set has a dart.
    """
    cells = np.ceil(weight).astype(np.int64)
    which = np.repeat(np.arange(len(element)), cells)
    level = np.arange(len(which)) - np.repeat(np.cumsum(cells) - cells, cells)
    seed, room, owner = mix(element[which] + level.astype(np.uint64) * _STEP), weight[which] - level, row[which]
    earliest = np.full(n * k, _NEVER)
    active, time, span = np.arange(len(seed)), 0, 1
    while len(active):
        cell = np.repeat(active, span)
        unit = np.tile(np.arange(time, time + span, dtype=np.uint64), len(active))
        fall = mix(seed[cell] + (unit + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03))
        darts = np.searchsorted(_POISSON, fall, side="right")
        at = np.repeat(np.arange(len(cell)), darts)
        nth = np.arange(len(at)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(fall[at] ^ (nth.astype(np.uint64) + np.uint64(1)) * _STEP)
        hit = (dart >> np.uint64(40)) / float(1 << 24) < room[cell[at]]
        at, dart = at[hit], dart[hit]
        when = (unit[at] << np.uint64(44)) | (mix(dart) >> np.uint64(20))
        np.minimum.at(earliest, owner[cell[at]] * k + (dart % np.uint64(k)).astype(np.int64), when)
        waiting = (earliest == _NEVER).reshape(n, k).any(1)
        active = active[waiting[owner[active]]]
        time += span
        span = time
    return earliest.reshape(n, k)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bands of each text; none for a text without words."""
    for batch in slices(batches):
        row, element, weight = weighted_shingles(*buffer(batch.column("text")))
        earliest = dart_signatures(row, element, weight, batch.num_rows, BANDS * ROWS).reshape(-1, BANDS, ROWS)
        bands = np.tile(np.arange(BANDS, dtype=np.uint64), (batch.num_rows, 1))
        for i in range(ROWS):
            bands = mix(bands * _STEP + earliest[:, :, i])
        empty = np.bincount(row, minlength=batch.num_rows) == 0
        offsets = np.concatenate([[0], np.cumsum(np.where(empty, 0, BANDS))]).astype(np.int32)
        keys = pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands[~empty].ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "h1", "h2")), keys], ["id", "h1", "h2", "keys"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's shingles for exact comparison; the n-th occurrence of a shingle is an element of its own."""
    for batch in slices(batches):
        row, element, weight = weighted_shingles(*buffer(batch.column("text")))
        times = weight.astype(np.int64)
        which = np.repeat(np.arange(len(row)), times)
        nth = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times)
        cells = mix(element[which] + nth.astype(np.uint64) * _STEP) >> np.uint64(32)
        packed = np.unique((row[which].astype(np.uint64) << np.uint64(32)) | cells)
        count = np.bincount((packed >> np.uint64(32)).astype(np.int64), minlength=batch.num_rows)
        offsets = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
        sets = pa.ListArray.from_arrays(pa.array(offsets), pa.array(packed.astype(np.uint32).view(np.int32)))
        yield pa.RecordBatch.from_arrays([batch.column("id"), sets], ["node", "cells"])


def _links(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose weighted Jaccard similarity reaches the threshold."""
    left = sets.select(F.col("node").alias("a"), F.col("cells").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("cells").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return pairs.join(right, "b").join(left, "a").where(
        common >= threshold * (F.size("x") + F.size("y") - common)).select("a", "b")


def _common_bands(signed: DataFrame) -> DataFrame:
    """Bands of so many texts that one task would take much longer than others to number them; at most four for each task.

    They come from a sample of the texts, and decide where a band is numbered, not what is compared.
    """
    some = signed.where(F.pmod("h2", F.lit(_SAMPLED)) == 0).dropDuplicates(["h1", "h2"])
    counts = saved(some.select(F.explode("keys").alias("key")).groupBy("key").count(), "band-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    tasks = int(signed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return counts.where(F.col("count") > max(8, total / (4 * tasks))).select("key", F.lit(True).alias("common"))


def _numbered(buckets: DataFrame, common: DataFrame | None = None) -> DataFrame:
    """The buckets with two texts or more, with each text's number in its bucket.

    A common bucket is numbered in ``_PARTS`` parts that take turns, so a few numbers at its end may be left out.
    """
    part = F.lit(0)
    if common is not None:
        buckets = buckets.join(F.broadcast(common), "key", "left")
        part = F.when(F.col("common"), F.pmod(F.xxhash64("node"), F.lit(_PARTS))).otherwise(part).cast("int")
    order = Window.partitionBy("key", "part").orderBy("node")
    numbered = buckets.withColumn("part", part).withColumns({"nth": F.row_number().over(order), "next": F.lead("node").over(order)})
    if common is not None:
        turns = (F.col("nth") - 1) * _PARTS + F.col("part") + 1
        numbered = numbered.withColumn("nth", F.when(F.col("common"), turns).otherwise(F.col("nth")))
        return numbered.where("nth > 1 or next is not null or common").drop("next", "part", "common")
    return numbered.where("nth > 1 or next is not null").drop("next", "part")


def _split(buckets: DataFrame, first: int, need: float) -> DataFrame:
    """The buckets whose texts are not all connected, as far as texts from number ``first`` on have others after them.

    A text leaves a bucket that has no other text near enough to it in size.
    """
    pieces = buckets.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.max("nth").alias("last"),
                                        F.min("n").alias("smallest"), F.max("overlap").alias("most"))
    possible = F.least("overlap", "most") >= need * (F.col("n") + F.col("smallest")) - 0.001
    open_ = buckets.join(pieces.where(f"low != high and last > {first}"), "key").where(possible)
    return open_.select(*buckets.columns)


def _untested(buckets: DataFrame, first: int, stop: int, need: float) -> tuple[DataFrame | None, DataFrame]:
    """Pairs of the texts numbered ``first`` to ``stop - 1`` with later ones of another piece, and the open buckets.

    Left out are pairs whose possible overlap is too small for their sizes.
    """
    buckets = saved(_split(buckets, first, need), "buckets")
    if buckets.isEmpty():
        return None, buckets
    lead = buckets.where(F.col("nth").between(first, stop - 1)).select(
        "key", F.col("node").alias("a"), F.col("nth").alias("lead"), F.col("root").alias("r"), F.col("n").alias("m"),
        F.col("overlap").alias("other"))
    possible = F.least("overlap", "other") >= need * (F.col("n") + F.col("m")) - 0.001
    pairs = buckets.join(lead, "key").where(F.expr("nth > lead and root != r") & possible).select("a", F.col("node").alias("b")).distinct()
    return pairs, buckets


def _connected(buckets: DataFrame, links: DataFrame) -> DataFrame:
    """The buckets with the roots that follow from new links."""
    known = buckets.select("node", "root").distinct()
    between = links.join(known.toDF("a", "ra"), "a").join(known.toDF("b", "rb"), "b").select(
        F.col("ra").alias("a"), F.col("rb").alias("b"))
    roots = components(between).toDF("root", "new")
    return buckets.join(roots, "root", "left").withColumn("root", F.coalesce("new", "root")).drop("new")


def _by_rare_shingles(nodes: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Buckets in which every two of ``nodes`` meet that are similar enough, and few others.

    Shingles are put in one order, the rarest first. Let two texts have ``n``
    and ``m`` shingles, and let the first common one be the ``p``-th of a text,
    from 0. They have at most ``n - p`` in common, and need
    ``t / (1 + t) * (n + m)``. So only the first shingles matter, the fewer the
    nearer the two are in size. A bucket is a shingle with two classes of sizes.
    Texts that merely share a long passage have rarer shingles before it.
    """
    width, need = math.log(1.05), threshold / (1 + threshold)
    cells = nodes.join(sets, "node").select("node", "root", F.size("cells").alias("n"), F.explode("cells").alias("cell"))
    common = cells.groupBy("cell").agg(F.count("*").alias("texts"))
    first = F.slice(F.array_sort(F.collect_list(F.struct("texts", "cell"))), 1, F.floor((1 - threshold) * F.first("n") + 1.001).cast("int"))
    ordered = cells.join(common, "cell").groupBy("node", "root", "n").agg(first.alias("first"))
    placed = ordered.select("node", "root", "n", F.posexplode("first").alias("p", "shingle")).where("shingle.texts > 1")
    own = F.floor(F.log("n") / width)
    reach = math.ceil(-math.log(threshold) / width)
    other = F.explode(F.sequence(own - reach, own + reach)).alias("other")
    smallest = F.greatest(F.exp(F.col("other") * width), threshold * F.col("n"))
    sized = placed.select("node", "root", "n", "p", "shingle.cell", own.alias("own"), other)
    return sized.where(F.col("n") - F.col("p") >= need * (F.col("n") + smallest) - 0.001).select(
        F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "node", "root", "n", (F.col("n") - F.col("p")).alias("overlap"))


def _known_as() -> Column:
    """The id of a row, or for one without an id a number above 2**62 derived from its text."""
    return F.coalesce("doc_id", F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 3))


def duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The class of near-duplicates of each row: ``doc_id`` and ``class_id``, the smallest id of the class.

    Classes are the connected components of all links, where a link joins
    equal texts and texts whose shingles of five words have a weighted Jaccard
    similarity of ``threshold`` or more. Null texts are empty, and all empty
    texts are equal. Texts without words are only linked with equal ones. Rows
    with the same id are one document and in one class. A row without an id is
    known by its text, under a number above 2**62. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(_known_as().alias("id"), F.xxhash64(text).alias("h1"),
                        F.xxhash64(F.lit(1), text).alias("h2"), text.alias("text"))
    signed = saved(texts.mapInArrow(_signed, "id long, h1 long, h2 long, keys array<long>"), "signatures")

    # Equal texts first: one of each goes on, so a text with very many copies is compared once.
    firsts = saved(signed.groupBy("h1", "h2").agg(F.min("id").alias("node")), "texts")
    copies = signed.select("id", "h1", "h2").join(firsts, ["h1", "h2"]).select(F.col("id").alias("a"), F.col("node").alias("b"))
    distinct = signed.join(firsts.select("h1", "h2", F.col("node").alias("id")), ["h1", "h2", "id"], "left_semi")
    bands = distinct.select(F.explode("keys").alias("key"), F.col("id").alias("node"), F.col("id").alias("root"),
                           F.lit(0).alias("n"), F.lit(0).alias("overlap")).distinct()
    buckets = saved(_numbered(bands, _common_bands(signed)), "buckets")
    involved = firsts.join(buckets.select("node").distinct(), "node", "left_semi").withColumnRenamed("node", "id")
    sets = saved(texts.join(involved, ["id", "h1", "h2"], "left_semi").select("id", "text").mapInArrow(
        _compared, "node long, cells array<int>").dropDuplicates(["node"]), "shingles")

    # The first three texts of each band are compared with all others of it, which connects most copies. Texts of bands
    # that are still in pieces get new buckets, by their rarest shingles. There the first 15 texts are compared with all
    # others that are not connected with them yet, then the next 240, and so on until no bucket is in pieces.
    need = threshold / (1 + threshold)
    links, first, stop, refined = copies.where("a != b"), 1, 4, False
    while True:
        pairs, buckets = _untested(buckets, first, stop, need)
        if pairs is None:
            break
        found = saved(_links(pairs, sets, threshold), "links")
        links = links.unionByName(found)
        buckets = _connected(buckets, found)
        first, stop = stop, 16 * stop
        if not refined:
            rest = _split(buckets, 1, need).select("node", "root").distinct()
            buckets, first, refined = saved(_numbered(_by_rare_shingles(rest, sets, threshold)), "buckets"), 1, True
            stop = 16
    roots = components(links)
    ids = docs.select("doc_id", _known_as().alias("id"))
    return ids.join(roots, F.col("id") == F.col("node"), "left").select("doc_id", F.coalesce("root", "id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row of each class of near-duplicates, that with the smallest id, with all columns."""
    classes = saved(duplicate_classes(docs, threshold), "classes")
    # Of a class the row known by the class's own id stays. Rows without an id may share it, so they count as repeated.
    may_be_kept = F.coalesce("doc_id", "class_id") == F.col("class_id")
    kept = saved(classes.where(may_be_kept).groupBy(F.col("class_id").alias("kept_id")).agg(F.count("*").alias("rows")), "kept")
    single = docs.join(kept.where("rows = 1"), _known_as() == F.col("kept_id"), "left_semi")
    if kept.where("rows > 1").isEmpty():
        return single
    repeated = docs.withColumn("_known_as", _known_as()).join(kept.where("rows > 1"), F.col("_known_as") == F.col("kept_id"), "left_semi")
    return single.unionByName(repeated.dropDuplicates(["_known_as"]).drop("_known_as"))
