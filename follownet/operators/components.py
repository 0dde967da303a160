"""Connected groups within many small graphs at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.session import stored


def _towards_smallest(pairs: DataFrame, graph: str, keep: str) -> DataFrame:
    """Replace the links of every node ``u`` by links to the smallest node it has.

    ``pairs`` (graph, u, v) says that ``u`` has ``v``; ``keep`` picks the pairs
    whose ``v`` gets a new link. The smallest nodes are stored, so that Spark can
    split the join where one node has very many neighbours.
    """
    smallest = stored(pairs.groupBy(graph, "u").agg(F.min("v").alias("a")), "smallest_nodes")
    return (pairs.where(keep).join(smallest, [graph, "u"]).where(F.col("a") != F.col("v"))
            .select(graph, "a", F.col("v").alias("b")).distinct())


def connected_groups(links: DataFrame, graph: str) -> DataFrame:
    """(graph, node, circle_id): each node of ``links`` with the smallest node connected to it.

    ``links`` has (graph, a, b) with a < b; nodes of different graphs are never
    connected. Two steps alternate: every node hands its larger neighbours to the
    smallest node it knows, then its smaller ones. Both keep what is connected,
    and after about as many rounds as the longest chain has binary digits every
    node is linked to the smallest one directly. Every round is stored.
    """
    current, before = links, None
    while True:
        found = current.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(graph, "a", "b").cast("decimal(38,0)"))).first()
        if found["n"] == 0 or found == before:
            break
        before = found
        down = F.struct(F.col("b").alias("u"), F.col("a").alias("v"))
        up = F.struct(F.col("a").alias("u"), F.col("b").alias("v"))
        own_a, own_b = (F.struct(F.col(c).alias("u"), F.col(c).alias("v")) for c in ("a", "b"))
        both = current.select(graph, F.inline(F.array(up, down, own_a, own_b)))
        larger = stored(_towards_smallest(both, graph, "v > u"), "links_of_larger")
        smaller = larger.select(graph, F.inline(F.array(down, own_b)))
        current = stored(_towards_smallest(smaller, graph, "v <= u"), "links_of_smaller")
    return (current.select(graph, F.inline(F.array(F.struct(F.col("b").alias("node"), F.col("a").alias("circle_id")),
                                                   F.struct(F.col("a").alias("node"), F.col("a").alias("circle_id")))))
            .distinct())
