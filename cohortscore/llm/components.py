"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _star(edges: DataFrame, upwards: bool) -> DataFrame:
    """Hang each node's neighbours (larger ones, or it and the smaller ones) on the smallest of them."""
    if upwards:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = around.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        hung = around.where("b > a").join(lowest, "a").select(F.col("low").alias("a"), "b")
    else:
        lowest = edges.groupBy("b").agg(F.min("a").alias("low"))
        joined = edges.join(lowest, "b")
        hung = joined.select(F.col("low").alias("a"), F.col("a").alias("b")).unionByName(
            lowest.select(F.col("low").alias("a"), "b"))
    return hung.where("a < b").distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node hangs on one node only, and those that others hang on on none."""
    hangs_on = edges.select(F.col("b").alias("node"), "a").unionByName(edges.select(F.col("a").alias("node"), "a"))
    return hangs_on.groupBy("node").agg((F.min("a") != F.max("a")).alias("torn")).where("torn").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """node and component, the smallest node that edges (a, b) lead to; nodes without an edge are not listed.

    Two kinds of steps alternate until every node hangs on one that hangs on no
    other: each takes a node's neighbours and hangs them on the smallest one, so
    paths shorten to stars in few rounds. The edges of each round are written to
    the checkpoint folder.
    """
    edges = cut_lineage(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                        .where("a < b").distinct())
    while not _are_stars(edges):
        edges = cut_lineage(_star(_star(edges, upwards=True), upwards=False))
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
