"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.llm.text import written


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect each node's larger (or other) neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    around = both.join(smallest, "a")
    kept = (
        around.where("b > a").select("b", "least")
        if larger
        else around.where("b < a").select("b", "least").unionByName(smallest.select(F.col("a").alias("b"), "least"))
    )
    return kept.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node with an edge (a, b).

    Neighbours meet only in joins and aggregates, never in one task's memory,
    and the number of rounds grows with the logarithm of the graph.
    """
    edges = written(edges.where("a <> b").select("a", "b").distinct(), "edges")
    seen = None
    while True:
        edges = written(_stars(_stars(edges, larger=True), larger=False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = now
