"""Connected components of a graph given as a table of links.

Large-star and small-star steps alternate until every node links straight to the
smallest node of its component. Each round is a few joins and partial aggregates
over the links, staged in the shared folder; nothing but a checksum of the links
reaches the Spark driver. A hub's links are joined to one row, which adaptive
execution splits when they outgrow a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.arrow import staged


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour."""
    both = links.select("a", "b").union(links.select("b", "a"))
    # A staged table, and not an aggregate, lets adaptive execution split a hub in the join.
    least = staged(both.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
    return (
        both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node that has a link.

    ``links`` holds integer columns ``a`` and ``b`` in any order; repeated links,
    links with a null and links of a node to itself change nothing.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = staged(ordered.distinct(), "links")
    before, now = None, _checksum(current)
    while now != before:
        current = staged(_small_star(_large_star(current)), "links")
        before, now = now, _checksum(current)
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
