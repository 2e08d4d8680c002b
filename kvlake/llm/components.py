"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvlake.llm.storage import saved


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, of all nodes but the roots.

    ``edges`` has the columns ``a`` and ``b`` of a sortable type.  Each round
    links every node's neighbours to its smallest neighbour, first the larger
    ones, then the smaller ones, until only stars are left; that takes about
    the logarithm of the longest path.  Neighbours are never gathered in one
    place, so a node may have any number of them.
    """

    def to_smallest(links: DataFrame) -> DataFrame:
        """Links from every neighbour of ``a`` to the smallest one, and from ``a`` itself."""
        smallest = links.groupBy("a").agg(F.min("b").alias("low"))
        joined = links.join(smallest, "a")
        return joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(smallest.select("a", F.col("low").alias("b")))

    def downward(links: DataFrame) -> DataFrame:
        pair = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        return saved(pair.where("a != b").distinct(), "components")

    links = downward(edges.select("a", "b"))
    while True:
        below = links.groupBy(F.col("a").alias("b")).agg(F.count("*").alias("n"))
        if below.where("n > 1").isEmpty() and links.join(below, "b", "left_semi").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = downward(to_smallest(downward(larger)))
