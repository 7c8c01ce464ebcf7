"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow.session import fresh_path


def _larger_first(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node beside it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Rows of (node, root): the smallest node of its component for every other linked node.

    Links (a, b) are rewired until each component is a star around its smallest
    node, which takes about as many passes as the logarithm of its longest path.
    Each pass is written to the shared folder, so that no pass repeats earlier ones.
    """
    spark, before = links.sparkSession, None
    links = _larger_first(links)
    while True:
        path = fresh_path(spark, "links")
        links.write.parquet(path)
        links = spark.read.parquet(path)
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 2**31)).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        links = _larger_first(_large_star(_larger_first(_small_star(links))))
