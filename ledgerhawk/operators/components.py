"""Connected components of a graph given as a table of links.

Large-star and small-star steps in turn: each node hands its neighbours on to
the least node it knows, until every component is a star around its least
node.  The number of rounds grows with the logarithm of the longest chain, not
with its length.  Each step is a partially aggregated minimum and an equi-join
on a node, which adaptive execution splits when one node has very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhawk.session import ensure_checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Links every greater neighbour of a node to the least node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Links a node and its lesser neighbours to the least of them; expects a > b in each link."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    handed_on = links.join(least, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return handed_on.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The nodes of ``links`` (a, b) with the least node of their component.

    Links may repeat, run either way or join a node to itself; links with a
    null end are left out.  A node that is linked with no other is missing
    from the result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    stars = (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct().checkpoint()
    )
    before = None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
        stars = _small_star(_large_star(stars)).checkpoint()
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
