"""Connected components of large edge tables, with no part of the graph on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.session import materialize


def _minima(edges: DataFrame) -> DataFrame:
    """For each node ``a``, the least of itself and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def _linked(edges: DataFrame) -> DataFrame:
    return edges.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); the root is the component's least node.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its smaller ones, to the
    least node it knows. Both keep components whole, and after a few rounds each is a star around its root.
    """
    edges = materialize(_linked(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _linked(both.join(_minima(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = _minima(edges)
        edges = materialize(_linked(edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                                    .union(least.select("a", F.col("m").alias("b")))))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
