"""Connected components of a graph given as pairs of integers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.shared_files import written


def _to_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Hangs the neighbours of each node on the smallest one among them and the node."""
    both = edges.unionByName(edges.selectExpr("b as a", "a as b")) if larger else edges
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    linked = both.join(least, "a")
    moved = linked.where("b > a").selectExpr("b as a", "least as b") if larger else linked.selectExpr("b as a", "least as b")
    if not larger:
        moved = moved.unionByName(least.selectExpr("a", "least as b"))
    return moved.where("a <> b").selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct()


def components(edges: DataFrame, write: Callable[[DataFrame], DataFrame] = written) -> DataFrame:
    """(node, component): the smallest node that each node of the edges (a, b) is linked to.

    Rounds of two steps hang nodes on ever smaller neighbours until nothing changes, in about as
    many rounds as the logarithm of the longest chain; each round is kept by ``write``.  A
    node with very many neighbours is only aggregated and joined, never gathered."""
    edges = write(edges.where("a <> b").selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct())
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.selectExpr("a as node", "b as component").unionByName(
                edges.selectExpr("b as node", "b as component").distinct())
        mark = now
        edges = write(_to_least(_to_least(edges, larger=True), larger=False))
