"""Connected components of a graph that lies in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.tables import SharedTables


def connected_components(edges: DataFrame, tables: SharedTables) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node that it reaches.

    Returns (node, component), one row per node that has an edge. Edges with a
    null end and loops are ignored; repeated edges don't matter.

    Alternates large-star and small-star steps: each links neighbours to the
    smallest one, which shortens long chains in a logarithmic number of rounds
    and never makes more edges than there were. Minima are summed map-side,
    and the joins back have one row per node on one side, so a node with very
    many neighbours can be split.
    """
    stars = tables.store(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = stars.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s")).first()
        if state == before or not state["n"]:
            return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
        before = state
        after = tables.store(_small_star(_large_star(stars)))
        tables.drop(stars)
        stars = after


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    linked = (edges.join(least, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b")))
    return linked.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
