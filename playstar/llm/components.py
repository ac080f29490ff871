"""Distributed union-find: connected components by alternating star contraction.

Each round re-links every node's larger neighbours to the node's smallest
neighbour, then every node's smaller neighbours likewise.  The number of links
never grows, and the rounds needed grow with the logarithm of the longest path,
so chains and very large groups both end after few rounds.  Only two numbers
per round reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.llm.store import stored


def _relink(links: DataFrame) -> DataFrame:
    """One round over links ``a > b``; returns links of the same form."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low")).toDF("n", "low")
    larger = (both.where("b > a").join(low, F.col("a") == F.col("n"))
              .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
    low = larger.groupBy("a").agg(F.min("b").alias("low")).toDF("n", "low")
    smaller = (larger.join(low, F.col("a") == F.col("n")).where("b > low")
               .select(F.col("b").alias("a"), F.col("low").alias("b")))
    return smaller.union(low.toDF("a", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label the ends of ``links`` (two columns, either order) with their component.

    Returns ``node, component``: one row for each value that has a link to
    another, and the smallest value reachable from it.  Links with a null end
    and links of a value to itself count as absent.
    """
    a, b = (F.col(c) for c in links.columns)
    links = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                   .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            break
        before = state
        links = stored(_relink(links), "links")
    return links.toDF("node", "component").union(
        links.select("b", "b").distinct())
