"""Connected components of a link table, as distributed union-find.

Every round re-points links towards the smallest node seen so far (a step over
all neighbours, then a step over the smaller ones), which at least halves the
depth of the trees.  The rounds end when the links form stars.  A round is
written to the shared folder, so that neither the plan nor a lost executor
brings earlier rounds back.  Nothing is collected but two numbers a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.corpus import saved


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _chain_smaller(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = links.groupBy("a").agg(F.min("b").alias("m"))
    others = links.join(low, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return low.select("a", F.col("m").alias("b")).unionByName(others).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that is not the smallest of its component.

    ``links`` has two columns of one orderable type; direction, repeats and
    self-links do not matter, rows with a null are ignored.  The component is
    named by its smallest node; nodes that do not appear are their own component.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (F.col(a) != F.col(b)).alias("ok"))
    links = saved(links.where("ok").select("a", "b").distinct(), "links")
    before = _state(links)
    while before[0]:
        links = saved(_chain_smaller(_towards_smallest(links)), "links")
        now = _state(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
