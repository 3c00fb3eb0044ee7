"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshlake.session import stored


def _downward(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end; loops go."""
    ends = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return ends.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``edges`` (columns ``a`` and ``b``); root is the smallest
    node that it reaches.

    Alternates two star operations until nothing changes: every node hands its larger neighbours,
    then its smaller ones, to the smallest neighbour it knows. Each is one aggregation and one join
    on the links, so no task ever holds a component; the number of rounds grows with the logarithm
    of its size. An empty table gives an empty result; repeated links count once.
    """
    links = stored(_downward(edges), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _downward(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        below = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(below, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        links = stored(_downward(small.select("e.*")), "links")
        # Only stars are left unchanged by a round, and in a star every node but the root links to the root.
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if now == before:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
        before = now
