"""What the friends of a seed have to do with each other: suggestions and circles.

Friends are those of ``follownet.operators.graph.EgoNetwork``: followees under
the follower threshold that follow back. A friend that many seeds share brings
its own friends to each of them, so the tables joined on a friend are stored
first: Spark then splits such a friend's rows over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from follownet.operators.components import connected_groups
from follownet.operators.graph import EgoNetwork, out_edges
from follownet.session import stored

DEFAULT_SUGGESTIONS = 10


def friends_of_friends(net: EgoNetwork) -> tuple[DataFrame, DataFrame]:
    """(seed_id, friend_id) of the unprotected friends, and (friend_id, user_id) of their own friends."""
    friends = stored(net.expanded, "open_friends")
    sources = stored(friends.select(F.col("friend_id").alias("seed_id")).distinct(), "friend_sources")
    theirs = EgoNetwork(sources, net.profiles, net.edges, net.max_followers).friends
    return friends, stored(theirs.select(F.col("seed_id").alias("friend_id"), F.col("friend_id").alias("user_id")),
                           "friends_of_friends")


def suggest_friends(net: EgoNetwork, k: int = DEFAULT_SUGGESTIONS) -> DataFrame:
    """(seed_id, user_id, common_friends, rank): accounts that share the most friends with a seed.

    Suggested are friends of the seed's unprotected friends that it doesn't
    follow yet. Equal counts rank by ascending id.
    """
    friends, theirs = friends_of_friends(net)
    shared = (friends.join(theirs, "friend_id").where(F.col("user_id") != F.col("seed_id"))
              .groupBy("seed_id", "user_id").agg(F.count(F.lit(1)).alias("common_friends")))
    followed = out_edges(net.seeds, net.edges).select("seed_id", "user_id")
    best = Window.partitionBy("seed_id").orderBy(F.col("common_friends").desc(), "user_id")
    return (shared.join(followed, ["seed_id", "user_id"], "left_anti")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= F.lit(k)))


def friend_ties(friends: DataFrame, net: EgoNetwork) -> DataFrame:
    """(seed_id, a, b), a < b: friends of one seed that follow each other.

    The follow graph is first cut down to edges between any two friends, then to
    mutual ones. Each tie then goes to the seeds that have both as friends.
    """
    members = stored(friends.select("friend_id").distinct(), "friend_members")
    inner = stored(net.edges.from_accounts(members, "friend_id").select("src_id", "dst_id")
                   .join(members.select(F.col("friend_id").alias("dst_id")), "dst_id", "left_semi"), "edges_among_friends")
    back = inner.select(F.col("dst_id").alias("a"), F.col("src_id").alias("b"))
    mutual = stored(inner.where("src_id < dst_id").select(F.col("src_id").alias("a"), F.col("dst_id").alias("b"))
                    .join(back, ["a", "b"], "left_semi"), "mutual_ties")
    return (friends.select("seed_id", F.col("friend_id").alias("a")).join(mutual, "a")
            .join(friends.select("seed_id", F.col("friend_id").alias("b")), ["seed_id", "b"], "left_semi")
            .select("seed_id", "a", "b"))


def friend_circles(net: EgoNetwork) -> DataFrame:
    """(seed_id, friend_id, ties, circle_id, circle_size): friends grouped by their ties to each other.

    A circle holds the friends that are connected by ties among the seed's
    friends; its id is its smallest member. A friend without ties is a circle of one.
    """
    friends = stored(net.friends.select("seed_id", "friend_id"), "friends")
    links = stored(friend_ties(friends, net), "friend_ties")
    ends = links.select("seed_id", F.explode(F.array("a", "b")).alias("friend_id"))
    ties = ends.groupBy("seed_id", "friend_id").agg(F.count(F.lit(1)).alias("ties"))
    circles = connected_groups(links, "seed_id").select("seed_id", F.col("node").alias("friend_id"), "circle_id")
    placed = stored(
        friends.join(ties, ["seed_id", "friend_id"], "left").join(circles, ["seed_id", "friend_id"], "left")
        .select("seed_id", "friend_id", F.coalesce("ties", F.lit(0)).cast("bigint").alias("ties"),
                F.coalesce("circle_id", "friend_id").alias("circle_id")), "placed_friends")
    sizes = stored(placed.groupBy("seed_id", "circle_id").agg(F.count(F.lit(1)).alias("circle_size")), "circle_sizes")
    return placed.join(sizes, ["seed_id", "circle_id"]).select("seed_id", "friend_id", "ties", "circle_id", "circle_size")
