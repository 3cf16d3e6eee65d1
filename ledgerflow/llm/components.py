"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (long ``a``, ``b``) is connected with: ``node, root``.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. The number
    of steps grows with the logarithm of the graph, and each step aggregates
    by node, so a node with very many links needs no task of its own.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct()
    edges, before = saved(edges, "links"), None
    while True:
        digest = edges.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if digest == before:
            return edges.select(F.col("v").alias("node"), F.col("u").alias("root")).unionByName(
                edges.select(F.col("u").alias("node"), F.col("u").alias("root")).distinct())
        before = digest
        # v > u in every edge, so the smallest neighbour of a node, or itself, is the least u of its edges, or itself.
        least = edges.groupBy(F.col("v").alias("x")).agg(F.min("u").alias("m"))
        large = edges.join(least, F.col("u") == F.col("x"), "left").select("v", F.coalesce("m", "u").alias("u")).distinct()
        least = large.groupBy(F.col("v").alias("x")).agg(F.min("u").alias("m"))
        small = large.join(least, F.col("v") == F.col("x")).select(
            F.explode(F.array(F.struct(F.col("v"), F.col("m").alias("u")), F.struct(F.col("u").alias("v"), F.col("m").alias("u")))).alias("e")
        ).select("e.*").where("v != u").distinct()
        edges = saved(small, "links")
