"""Connected components of a table of links, by alternating large-star and small-star steps.

Each step replaces the links of every node by links to its smallest neighbour, so that after a
number of rounds that grows with the logarithm of the longest chain each component is a star around
its smallest node. Links are written to the shared folder between steps and never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busline.llm.tables import written


def _to_smallest(links: DataFrame, large: bool) -> DataFrame:
    """`links` has a > b. Large: larger neighbours move to the node's smallest one; small: all others do."""
    neighbours = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if large:
        neighbours = neighbours.union(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    lowest = neighbours.groupBy("node").agg(F.least(F.min("other"), F.min("node")).alias("low"))
    moved = neighbours.join(lowest, "node")
    if large:
        moved = moved.where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("other").alias("a"), F.col("low").alias("b")).union(
            lowest.select(F.col("node").alias("a"), F.col("low").alias("b"))
        )
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """`node` and `component` (the smallest node it reaches) for every node of links `a`, `b` but the smallest."""
    same = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = written(links, "links")
    before = links.agg(*same).first()
    while before[0]:
        links = written(_to_smallest(_to_smallest(links, large=True), large=False), "links")
        after = links.agg(*same).first()
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
