"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.session import materialize


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link every node's neighbours (larger ones, or smaller ones and itself) to its least neighbour."""
    if large:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    linked = near.join(least, "a")
    if large:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return linked.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m")).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node that each linked node reaches: columns ``node`` and ``component``.

    ``edges`` has two bigint columns ``a`` and ``b``; loops, repeats and either
    direction are fine, rows with a null are ignored.  Nodes without a link to
    another node are left out.  Every step is written to the checkpoint folder.
    """
    edges = materialize(edges.select("a", "b").where("a <> b").distinct())
    seen = None
    while True:
        # The steps end when a large star changes nothing: then every node points at its component's least.
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        edges = materialize(_star(_star(edges, True), False))
