"""Connected components of a link table, by alternating star contractions.

Each step replaces a node's links by links to the smallest node it knows of, so a
chain of any length contracts in a logarithmic number of steps.  Steps are joins and
grouped minima, which Spark pre-aggregates and whose hot keys it can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.store import written


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link at most and none leads on to a further node."""
    ends = "inline(array(struct(a as node, 1 as up, 0 as down), struct(b as node, 0 as up, 1 as down)))"
    nodes = links.selectExpr(ends).groupBy("node").agg((F.sum("up") + F.max("down")).alias("uses"))
    return nodes.agg(F.max("uses")).first()[0] in (None, 1)


def components(links: DataFrame) -> DataFrame:
    """From links (a, b) of long ids to rows (node, component) for every linked node but
    the smallest of each component; ``component`` is that smallest node."""
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        links = written(_small_star(_large_star(links)), "components")
        if _settled(links):
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
