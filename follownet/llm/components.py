"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.llm.tables import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (its larger ones, or its smaller ones and itself) to the smallest.

    The smallest neighbour comes from an aggregate that is stored first: both
    sides of the join are then plain shuffles, which Spark splits where one
    node has very many neighbours.
    """
    if larger:
        both = links.union(links.select("b", "a")).toDF("u", "v")
        least = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "least")
        moved = both.where("v > u").join(least, "u").select(F.col("m").alias("a"), F.col("v").alias("b"))
    else:
        down = links.select(F.col("b").alias("u"), F.col("a").alias("v"))
        least = stored(down.groupBy("u").agg(F.min("v").alias("m")), "least")
        moved = (down.join(least, "u").where("v != m").select(F.col("m").alias("a"), F.col("v").alias("b"))
                 .union(least.select(F.col("m").alias("a"), F.col("u").alias("b"))))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a < b): the smallest node reachable.

    Alternates the large-star and small-star steps until every node links
    straight to the smallest of its component. The link count never grows and
    the number of rounds follows the logarithm of the longest chain. Each
    round is stored, so that a lost executor does not repeat earlier rounds.
    """
    current = stored(links, "links")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if not state[0] or state == before:
            break
        before = state
        current = stored(_star(_star(current, larger=True), larger=False), "links")
    return current.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        current.select("a", "a").distinct())
