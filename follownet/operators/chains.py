"""Follow links from node to node up to the start of each chain."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.session import stored


def chain_starts(links: DataFrame) -> DataFrame:
    """(node, start, depth) for every row of ``links`` (node, up), which has each node at most once.

    ``start`` is the first node on the way up that has no link itself, ``depth`` the
    number of steps to it. Links must not form circles.

    In each round, every node whose pointer doesn't reach the start yet takes over the
    pointer of the node it points to, so the distance covered doubles: a chain of a
    million links takes 20 rounds. Finished nodes are not touched again. Every round
    is stored, and a node that very many point to is split over tasks.
    """
    links = stored(links.select("node", "up"), "chain_links")
    inner = links.select(F.col("node").alias("up"), F.lit(False).alias("at_start"))
    pointers = stored(links.join(inner, "up", "left").select(
        "node", "up", F.lit(1).alias("depth"), F.coalesce("at_start", F.lit(True)).alias("at_start")), "chain_pointers")
    finished = [pointers.where("at_start")]
    while not (waiting := pointers.where("NOT at_start")).isEmpty():
        further = reduce(DataFrame.union, finished, waiting).select(
            F.col("node").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"),
            F.col("at_start").alias("next_at_start"))
        pointers = stored(waiting.join(further, "up").select(
            "node", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"),
            F.col("next_at_start").alias("at_start")), "chain_pointers")
        finished.append(pointers.where("at_start"))
    return reduce(DataFrame.union, finished).select("node", F.col("up").alias("start"), "depth")
