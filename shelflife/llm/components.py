"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.llm.common import materialize


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Per node ``a``: the smallest of itself and its neighbours, stored so that joins can split."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
    return materialize(smallest.select("a", F.least("a", "least").alias("least")), "smallest")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected edges ``a, b`` (long columns).

    ``component`` is the smallest node that can be reached.  Each pass hangs the
    larger neighbours of every node, then the node itself, on its smallest
    neighbour, so any graph becomes a set of stars after a number of passes that
    grows with the logarithm of its size.  Loops and repeated edges do no harm.
    """
    def marks(table: DataFrame):
        return table.agg(F.count("a"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()

    current = materialize(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a <> b").distinct(),
        "edges",
    )
    seen = marks(current)
    while seen[0]:
        both = current.union(current.select(F.col("b"), F.col("a")))
        larger = materialize(
            both.join(_towards_smallest(both), "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(),
            "edges",
        )
        hung = larger.join(_towards_smallest(larger), "a")
        current = materialize(
            hung.select("a", F.col("least").alias("b"))
            .union(hung.where("b <> least").select("b", "least")).distinct(),
            "edges",
        )
        now = marks(current)
        if now == seen:
            break
        seen = now
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
