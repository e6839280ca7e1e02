"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwatch.llm.common import materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """`(id, component)` for every id in `edges(a, b)`; a component is named by its smallest id.

    Union-find by contraction: in each round every id hands its larger, then its
    smaller neighbours to the smallest id among them. The number of rounds
    grows with the logarithm of the longest path. Edges stay distributed; a
    hub's edges are reduced per task before they are shuffled.
    """
    edges = materialized(_ordered(edges), "edges")
    before = None
    while True:
        edges = materialized(_small_star(_large_star(edges)), "edges")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    members = edges.select(F.col("b").alias("id"), F.col("a").alias("component"))
    return members.union(edges.select("a", "a")).distinct()


def _ordered(edges: DataFrame) -> DataFrame:
    """Edges from the smaller to the larger id, once each, without loops."""
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of every id to its smallest neighbour (or itself)."""
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
    return _ordered(both.where("b > a").join(smallest, "a").select(F.col("to").alias("a"), "b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every id and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("b").agg(F.min("a").alias("to"))
    moved = edges.join(smallest, "b").select(F.col("to").alias("a"), F.col("a").alias("b"))
    return _ordered(moved.union(smallest.select("to", "b")))
