"""Connected components of an edge list, by Spark joins.

Every round, each node points to the smallest node it knows; edges are rewritten
to lead from there to the other neighbours ("large star", then "small star").
The number of rounds grows with the logarithm of the longest path, edges never
become more, and no node's neighbours are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postgrain.llm.stage import staged


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or the smaller ones and itself) to its smallest one."""
    if larger_only:
        sides = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = sides.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    linked = sides.join(least, "a")
    if larger_only:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
            least.select("a", F.col("least").alias("b")))
    return linked.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); a component is named by its smallest node."""
    edges = staged(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b").distinct(), "edges")
    last = None
    while True:
        edges = staged(_star(_star(edges, larger_only=True), larger_only=False), "edges")
        # Sums of hashes tell whether anything has moved.
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == last:
            break
        last = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        roots.select("node", F.col("node").alias("component")))
