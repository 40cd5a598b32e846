"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episodia.llm.tables import written


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest id around that node."""
    both = edges.union(edges.select("low", "high"))
    both = both.toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    return both.where("other > node").join(least, "node").select("other", "least").toDF("high", "low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select("low", "least")
    return moved.union(least).toDF("high", "low").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest id reachable, for every node of ``edges``.

    ``edges`` has two id columns in any order; repeated edges, loops and nulls do no harm.  Two kinds of stars are
    drawn in turn until every node points at the smallest id of its component.  Each turn aggregates before it
    joins, so a node with very many neighbours is no burden to one task, and is written to the shared folder.
    """
    a, b = edges.columns
    now = written(edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "edges")
    state = None
    while True:
        now = written(_small_star(_large_star(now)), "components")
        new = now.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if new == state:
            return now.toDF("node", "component").union(now.select("low", "low").distinct())
        state = new
