"""Nearest neighbours by inner product over low-dimensional projections.

One more component gives all vectors the same length, so the largest inner
product becomes the smallest distance. A few Gaussian (2-stable) directions
project them, and one kd-tree over the projections divides the whole table:
its upper part into regions, its lower part, built where a region is read, into
leaves. A query is first compared with the leaf and the region that it falls
into. From then on a leaf is verified only as long as, by the chi-square
distribution of projected distances, it may well hold a vector nearer than the
worst one found; for most regions that rules out the whole region at once.

Queries are taken in blocks of bounded size, each sent to every task, so the
table is shuffled once, however many queries or regions there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.best import Best
from ledgerflow.llm.storage import saved
from ledgerflow.llm.units import entries
from ledgerflow.session import empty_frame

#: Number of projected dimensions; even, so that the chi-square distribution has a closed form.
DIRECTIONS = 8
_LEAF = 128
#: Points from which the regions are drawn up; every vector is indexed.
_SAMPLE = 1 << 16
_FOUND = "query_id long, vec_id long, score double"


def chi_square(x: np.ndarray, degrees: int) -> np.ndarray:
    """Chance that a chi-square variable with an even number of degrees is at most ``x``."""
    half, term = x / 2, np.ones_like(x)
    total = term.copy()
    for i in range(1, degrees // 2):
        term = term * half / i
        total += term
    return 1 - np.exp(-half) * total


def _reach(confidence: float) -> float:
    """The chi-square value that a variable stays under with this probability."""
    grid = np.linspace(0, 100, 100_001)
    return float(grid[np.searchsorted(chi_square(grid, DIRECTIONS), min(confidence, 1 - 1e-12))])


class Regions(NamedTuple):
    """The upper part of the kd-tree: the dimension and place of each cut; those below cut ``i`` are ``2i + 1`` and ``2i + 2``."""

    dimension: np.ndarray
    cut: np.ndarray

    def find(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        while len(node) and node[0] < len(self.cut):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.dimension[node]] > self.cut[node])
        return node - len(self.cut)


def _regions(points: np.ndarray, number: int) -> Regions:
    """Cuts at the median of the widest dimension until there are ``number`` regions, a power of two."""
    dimension, cut, parts = np.zeros(number - 1, np.int64), np.zeros(number - 1), [np.arange(len(points))]
    for i in range(number - 1):
        rows = parts[i]
        if len(rows):
            dimension[i] = np.argmax(np.ptp(points[rows], 0))
            cut[i] = np.median(points[rows, dimension[i]])
        low = points[rows, dimension[i]] <= cut[i]
        parts += [rows[low], rows[~low]]
    return Regions(dimension, cut)


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """Halve at the median of the widest dimension down to small leaves."""
    done, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= _LEAF:
            done.append(rows)
            continue
        part = points[rows]
        rows = rows[np.argpartition(part[:, np.argmax(np.ptp(part, 0))], len(rows) // 2)]
        open_ += [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
    return done


class Queries(NamedTuple):
    """Queries with their projections, their regions, and the worst score that is still of use."""

    ids: np.ndarray
    vectors: np.ndarray
    projected: np.ndarray
    home: np.ndarray
    worst: np.ndarray


def _search(region: int, ids: np.ndarray, vectors: np.ndarray, projected: np.ndarray, queries: Queries, at_home: bool,
            best: Best, longest: float, reach: float) -> int:
    """Compare the vectors of a region with the queries that live there, or with all others that may find neighbours in it.

    Returns the number of pairs that were compared.
    """
    leaves = _leaves(projected)
    low, high = (np.array([f(projected[leaf], 0) for leaf in leaves]) for f in (np.min, np.max))
    some = np.flatnonzero((queries.home == region) == at_home)
    squares = (queries.vectors[some] ** 2).sum(1) + longest

    def within(places: np.ndarray, box: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Projected distance to a box, and whether it leaves enough chance of a nearer vector."""
        spot = queries.projected[some[places]]
        ahead = (np.maximum(0, np.maximum(box[0] - spot, spot - box[1])) ** 2).sum(1)
        worst = np.maximum(best.worst[some[places]], queries.worst[some[places]])
        return ahead, ahead <= reach * np.maximum(squares[places] - 2 * worst, 1e-12)

    def verify(leaf: np.ndarray, places: np.ndarray) -> int:
        for start in range(0, len(places), 4096):
            chosen = some[places[start : start + 4096]]
            worst = np.maximum(best.worst[chosen], queries.worst[chosen])
            # Products of whole matrices differ in their last digits, so they only tell what to compute row by row.
            slack = 1e-9 * squares[places[start : start + 4096]]
            i, j = np.nonzero(queries.vectors[chosen] @ vectors[leaf].T >= (worst - slack)[:, None])
            i, j = chosen[i], leaf[j]
            i, j = (x[ids[j] != queries.ids[i]] for x in (i, j))
            best.add(i, (queries.vectors[i] * vectors[j]).sum(1), ids[j])
        return len(leaf) * len(places)

    pairs, everyone = 0, np.arange(len(some))
    reachable = everyone[within(everyone, (low.min(0), high.max(0)))[1]]
    nearest = np.full(len(some), -1)
    if at_home:
        ahead = np.column_stack([within(reachable, box)[0] for box in zip(low, high)]) if len(reachable) else np.zeros((0, 1))
        nearest[reachable] = ahead.argmin(1)
        for number, leaf in enumerate(leaves):
            pairs += verify(leaf, np.flatnonzero(nearest == number))
    for number, leaf in enumerate(leaves):
        places = reachable[nearest[reachable] != number]
        pairs += verify(leaf, places[within(places, (low[number], high[number]))[1]])
    return pairs


def _by_region(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each region together; a region that is divided over tasks is searched in parts."""
    held = []
    for batch in batches:
        region = batch.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(region)) + 1), len(region)] if len(region) else [0]
        for start, stop in zip(edges, edges[1:]):
            if held and held[0].column(0)[0].as_py() != region[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


def _searcher(queries: Queries, at_home: bool, k: int, longest: float, reach: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries.ids), k, float)
        for table in _by_region(batches):
            batch = table.combine_chunks().to_batches()[0]
            _search(batch.column(0)[0].as_py(), batch.column(1).to_numpy(), entries(batch, "vector"), entries(batch, "projected"),
                    queries, at_home, best, longest, reach)
        best.settle()
        yield pa.RecordBatch.from_arrays([pa.array(queries.ids[best.group]), pa.array(best.id), pa.array(best.score)],
                                         ["query_id", "vec_id", "score"])

    return run


def _of_one_length(rows: DataFrame, asked: DataFrame, size: int, number: int, longest: float, k: int, confidence: float,
                   per_region: int, block: int) -> list[DataFrame]:
    """Neighbours found among vectors of one length, as several tables."""
    directions = np.random.default_rng(0).normal(size=(size + 1, DIRECTIONS))

    def project(vectors: np.ndarray) -> np.ndarray:
        level = np.sqrt(np.maximum(longest - (vectors**2).sum(1), 0))
        return np.column_stack([vectors, level]) @ directions

    regions = 1 << max(0, (-(-number // per_region) - 1).bit_length())
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(min(1, _SAMPLE / number) * (1 << 30))
    sample = rows.where(share).select("vector").toArrow().combine_chunks() if regions > 1 else None
    points = project(entries(sample.to_batches()[0], "vector")) if sample else np.zeros((0, DIRECTIONS))
    tree = _regions(points, regions)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                projected = project(entries(batch, "vector"))
                offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * DIRECTIONS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tree.find(projected)), *batch.columns, pa.ListArray.from_arrays(offsets, pa.array(projected.ravel()))],
                    ["region", *batch.schema.names, "projected"])

    placed = rows.mapInArrow(place, "region long, vec_id long, vector array<double>, projected array<double>")
    placed = saved(placed.repartition(regions, "region").sortWithinPartitions("region"), "regions")
    blocks, found, reach = -(-asked.count() * size // block), [], _reach(confidence)
    for part in range(blocks):
        chosen = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == part).toArrow().combine_chunks()
        if not chosen.num_rows:
            continue
        chosen = chosen.to_batches()[0]
        vectors = entries(chosen, "vector")
        projected = vectors @ directions[:-1]
        queries = Queries(chosen.column(0).to_numpy(), vectors, projected, tree.find(projected), np.full(len(vectors), -np.inf))
        found.append(saved(placed.mapInArrow(_searcher(queries, True, k, longest, reach), _FOUND), "neighbours"))
        if regions > 1:
            nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
            worst = found[-1].withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") == k).toArrow()
            order = np.argsort(queries.ids)
            queries.worst[order[np.searchsorted(queries.ids, worst["query_id"].to_numpy(), sorter=order)]] = worst["score"].to_numpy()
            found.append(saved(placed.mapInArrow(_searcher(queries, False, k, longest, reach), _FOUND), "neighbours"))
    return found


def nearest(vectors: DataFrame, is_query, k: int = 20, confidence: float = 0.9, per_region: int = 8192, block: int = 1 << 22) -> DataFrame:
    """The ``k`` rows found nearest to each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    its rows. ``score`` is the inner product in double precision, ties go to the
    smaller id. Rows with the query's own id are no candidates. Vectors that are
    null, zero or hold a null or non-finite component take no part, nor do rows
    without an id; a query is compared with vectors of its own length. Equal
    rows count once. Of different rows with one id the smallest is the query, and
    as candidates they count with their best score.

    ``confidence`` is the chance with which a neighbour at the worst distance
    found must have shown up before a query stops. ``block`` is the number of
    components of the queries that are sent to every task at once.
    """
    sound = (
        vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("query"))
        .where(F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0)
               & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
        .dropDuplicates(["vec_id", "vector"])
    )
    # No query needs more than the k + 1 smallest ids of equal vectors, so a vector with very many copies fills no region.
    copies, of_id = Window.partitionBy("vector").orderBy("vec_id"), Window.partitionBy("vec_id").orderBy("vector")
    firsts = sound.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    rows = saved(firsts.select("vec_id", "vector"), "vectors")
    asked = sound.where("query").withColumn("nth", F.row_number().over(of_id)).where("nth = 1")
    asked = saved(asked.select("vec_id", "vector"), "queries")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    lengths = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("number"), F.max(square).alias("longest")).collect()
    found = [empty_frame(vectors.sparkSession, _FOUND)]
    for length in lengths:
        alike = [table.where(F.size("vector") == length["size"]) for table in (rows, asked)]
        found += _of_one_length(*alike, *length, k, confidence, per_region, block)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return reduce(DataFrame.unionByName, found).groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).select(
        "query_id", F.row_number().over(best).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
