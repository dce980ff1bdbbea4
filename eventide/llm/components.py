"""Connected components of a link table that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for the ends of ``links`` (columns ``a`` and ``b``).

    Each round links every node's larger neighbours to its smallest one, then
    the smaller ones, until every node hangs on its component's smallest node.
    Minima are added up before they are shuffled, and written before they are
    joined: Spark then sees how many links each node has, and splits those of a
    node with very many over several tasks.
    """
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        least = stored(least)
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = stored(larger.distinct())
        least = stored(larger.groupBy("a").agg(F.min("b").alias("low")))
        moved = F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
        smaller = larger.join(least, "a").select(moved.alias("a"), F.col("low").alias("b"))
        after = stored(smaller.filter("a <> b").distinct())
        unsettled = after.join(after.select(F.col("b").alias("a")).distinct(), "a", "left_semi").limit(1).count()
        several = after.groupBy("a").count().filter("count > 1").limit(1).count()
        links = after
        if not unsettled and not several:
            break
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
