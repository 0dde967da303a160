"""Put posts back into the conversations they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.operators.chains import chain_starts
from follownet.session import stored


def reply_threads(posts: DataFrame) -> DataFrame:
    """(status_id, thread_id, depth, thread_size, parent_missing) for every post.

    ``posts`` is the clean post table. A post's parent is the post it replies to,
    if the table holds it and it is older; a post without one starts a thread.
    """
    narrow = stored(posts.select("status_id", "in_reply_to_status_id"), "post_parents")
    replies = (narrow.where(F.col("in_reply_to_status_id") < F.col("status_id"))
               .select(F.col("status_id").alias("node"), F.col("in_reply_to_status_id").alias("up"))
               .join(narrow.select(F.col("status_id").alias("up")), "up", "left_semi"))
    found = chain_starts(replies).withColumnRenamed("node", "status_id")
    placed = stored(narrow.join(found, "status_id", "left").select(
        "status_id", F.coalesce("start", "status_id").alias("thread_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
        (F.col("in_reply_to_status_id").isNotNull() & F.col("start").isNull()).alias("parent_missing")), "placed_posts")
    sizes = stored(placed.groupBy("thread_id").agg(F.count(F.lit(1)).alias("thread_size")), "thread_sizes")
    return placed.join(sizes, "thread_id").select("status_id", "thread_id", "depth", "thread_size", "parent_missing")
