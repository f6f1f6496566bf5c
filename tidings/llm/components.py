"""Connected components of a link table, as rounds of joins and minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.stored import stored


def _least_neighbour(links: DataFrame) -> DataFrame:
    """For each node ``a``: the smallest of itself and its neighbours ``b``."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` (bigint). Returns ``node`` and
    ``component`` for each node that has a link to another one. Each round
    points larger neighbours at the smallest one, then smaller neighbours, so
    chains halve from round to round; a node with very many links is only ever
    one side of a join and a minimum. No links give an empty result.
    """
    links = stored(links.filter("a <> b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        large = (both.join(_least_neighbour(both), "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        joined = large.join(_least_neighbour(large), "a")
        small = (joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(joined.select("a", F.col("least").alias("b")))
                 .filter("a <> b").distinct())
        links = stored(small, "links")
        # The round's outcome in two numbers; equal ones mean nothing moved.
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
