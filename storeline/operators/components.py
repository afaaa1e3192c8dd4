"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.session import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``edges`` (a, b); the component is its smallest node.

    Each round points every node at the smallest node it knows of, first from
    its larger neighbours, then from its smaller ones, until all nodes of a
    component hang on its smallest one. Long chains shrink by a constant
    factor a round, so the rounds grow with the logarithm of the longest chain, and
    there is no bound on them. Rows with a NULL end and loops add nothing
    (a node that only loops is its own component).
    """
    named = edges.select("a", "b").where("a is not null and b is not null")
    links = staged(named.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    loops = links.where("a = b").select("a", "b")
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
                 .union(lowest.select("a", F.col("low").alias("b"))))
        links = staged(small.distinct(), "links")
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return (found.union(links.select("b", "b")).union(loops)
            .groupBy("node").agg(F.min("component").alias("component")))


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    mark = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.bit_xor(mark), F.sum(mark % 1_000_003)).first())
