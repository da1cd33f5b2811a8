"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its component's smallest node, ``root``, for every node of ``links`` (columns ``a`` and ``b``).

    Links are rewired to ever smaller neighbours until each component is a star. Every step
    aggregates before it shuffles, so a node with very many links is no burden, and checkpoints
    its links, so that a lost executor costs one step. Links with a null end are ignored.
    """
    pairs = links.dropna().where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        # Every larger neighbour of a node is linked to the node's smallest neighbour instead ...
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        pairs = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # ... then every smaller neighbour too.
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        pairs = pairs.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
            .alias("x")).select("x.*").where("a != b").distinct().checkpoint()
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
