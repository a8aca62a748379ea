"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import saved


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its larger end to its smaller; self-links go."""
    return (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where("a > b").distinct())


def _lowered(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _gathered(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _ordered(moved.union(least.select("a", "least")))


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for every linked node but the smallest itself.

    ``links`` has two integer columns; their order, repeats and self-links don't matter, and an
    empty table gives an empty result.  Each pass keeps one row per link at most and gathers no
    group, so a node may have any number of links; the number of passes grows with the
    logarithm of the longest chain.  Passes are saved, so lineage stays short.
    """
    links = saved(_ordered(links.toDF("a", "b").where("a is not null and b is not null")))
    state = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return links.toDF("node", "component")
        state = seen
        links = saved(_gathered(_lowered(links)))
