"""Connected components of a graph given as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermalert.session import checkpointed


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link every ``b`` to the smallest neighbour of its ``a``, and ``a`` as well."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(smallest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: neighbours above a node are
    linked to the smallest one around it, then neighbours below it are.  Only
    sums by key and joins are used, so a node with very many links is no
    trouble, and the number of turns grows with the logarithm of the size.
    """
    links = checkpointed(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct()
        joined = _to_smallest(large)
        small = joined.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = checkpointed(small.unionByName(joined.select("a", F.col("low").alias("b"))).distinct())
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
