"""The network of who mentions whom in posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.functions.text import handle_key
from follownet.operators.timelines import readable_authors
from follownet.session import stored


def handle_owners(accounts: DataFrame) -> DataFrame:
    """(handle, user_id): the account that had each handle, in lower case, last.

    Every snapshot counts, so handles that were given up are known too. If several
    accounts had one, it is the one seen with it most recently, then the smallest id.
    """
    return accounts.groupBy(handle_key(F.col("screen_name")).alias("handle")).agg(
        F.max_by("user_id", F.struct(F.col("fetched_at"), -F.col("user_id"))).alias("user_id"))


def mention_network(posts: DataFrame, accounts: DataFrame, profiles: DataFrame, follow_edges: DataFrame) -> DataFrame:
    """(author_id, mentioned_id, posts, last_at, follows, followed_back): one row per mentioned pair.

    ``posts`` is the clean post table; only authors with a readable profile count,
    and nobody mentions themselves. A post counts once for an account, even if it
    names it twice or under two handles. ``follows`` says whether the author follows
    the mentioned account, ``followed_back`` whether that one follows the author.

    Handle owners and pairs are stored, so mentions of a very popular account are
    spread over tasks; of the follow edges only those between such pairs are shuffled
    further.
    """
    named = (posts.where(F.size("mentions") > 0)
             .select("status_id", F.col("user_id").alias("author_id"), "created_at",
                     F.explode(F.array_distinct(F.transform("mentions", handle_key))).alias("handle")))
    owners = stored(handle_owners(accounts), "handle_owners").withColumnRenamed("user_id", "mentioned_id")
    readable = stored(readable_authors(profiles), "readable_authors").withColumnRenamed("user_id", "author_id")
    pairs = stored(
        stored(named, "named_handles").join(owners, "handle").where(F.col("author_id") != F.col("mentioned_id"))
        .join(readable, "author_id", "left_semi")
        .groupBy("author_id", "mentioned_id")
        .agg(F.count_distinct("status_id").alias("posts"), F.max("created_at").alias("last_at")), "mentioned_pairs")
    either_way = pairs.select(F.inline(F.array(
        F.struct(F.col("author_id").alias("src_id"), F.col("mentioned_id").alias("dst_id")),
        F.struct(F.col("mentioned_id").alias("src_id"), F.col("author_id").alias("dst_id")))))
    follows = stored(follow_edges.select("src_id", "dst_id").join(either_way, ["src_id", "dst_id"], "left_semi").distinct(),
                     "follows_among_mentioned")
    there = follows.select(F.col("src_id").alias("author_id"), F.col("dst_id").alias("mentioned_id"), F.lit(True).alias("there"))
    back = follows.select(F.col("dst_id").alias("author_id"), F.col("src_id").alias("mentioned_id"), F.lit(True).alias("back"))
    pair = ["author_id", "mentioned_id"]
    return pairs.join(there, pair, "left").join(back, pair, "left").select(
        *pair, "posts", "last_at", F.coalesce("there", F.lit(False)).alias("follows"),
        F.coalesce("back", F.lit(False)).alias("followed_back"))
