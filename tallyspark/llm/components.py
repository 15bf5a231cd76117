"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_root


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b"), F.col("a")))


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b``; links to oneself and repeated
    ones do no harm. Returns ``node`` and ``component`` for every node that is
    not the smallest of its component.

    Two steps alternate until nothing changes: each node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. The number of
    rounds grows with the logarithm of the graph. Nodes with very many links
    only take part in joins and minimums, never in lists.
    """
    checkpoint_root(links.sparkSession)
    stars = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        around = _both_ways(stars)
        least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = (around.where("b > a").join(least, "a").where("b <> m")
                  .select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct()
        down = larger.groupBy("a").agg(F.min("b").alias("m"))
        stars = (larger.join(down, "a").where("b <> m")
                 .select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(down.select("a", F.col("m").alias("b")))
                 .distinct().checkpoint())
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
