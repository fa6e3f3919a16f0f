"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lendwise.llm.staging import staged


def _through_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _through_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of those neighbours."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(smallest, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(smallest.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link to another.

    ``links`` has long columns a and b; repeats, both directions and links of
    a node to itself are allowed.  Returns ``node`` and ``component``; a table
    without links gives no row.

    Each pass replaces links by ones to smaller nodes, so that a component of
    any shape ends as a star around its smallest node after about log n
    passes.  Only a count and a checksum per pass reach the driver.
    """
    current = staged(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        current = staged(_through_smaller(staged(_through_larger(current), "links")), "links")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
