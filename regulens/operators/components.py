"""Connected components of a link table, as rounds of joins and group minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import written


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Point each node's neighbours at the node's smallest neighbour.

    The large star moves neighbours above the node, the small star those below.
    """
    both = links.select("a", "b").union(links.select("b", "a")) if large else links.select("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("low")).select(
        "a", F.least("a", "low").alias("low"))
    moved = both.join(least, "a")
    moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) if large else (
        moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            least.select("a", F.col("low").alias("b"))))
    return moved.where("a > b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up = 1 and down = 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Self-links and repeated links change nothing. Each round is written, so a
    lost executor costs a round at most. Rounds grow with the logarithm of a
    component's diameter.
    """
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a > b").distinct(), "links")
    while not _settled(links):
        links = written(_star(_star(links, True), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
