"""Dangling references: edges and posts that point to unknown accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KIND_EDGE_SRC = "edge_src"
KIND_EDGE_DST = "edge_dst"
KIND_POST_AUTHOR = "post_author"


def known_accounts(accounts: DataFrame) -> DataFrame:
    """Distinct user_id with at least one profile snapshot."""
    return accounts.select("user_id").distinct()


def dangling_references(follow_edges: DataFrame, posts: DataFrame,
                        accounts: DataFrame) -> DataFrame:
    """(kind, row_key, other_id, missing_id) for every reference to an unknown id.

    ``edge_src``/``edge_dst``: a distinct followed pair whose follower or
    followed account has no snapshot (row_key = src_id, other_id = dst_id);
    a pair with both unknown gives both rows. ``post_author``: a distinct
    (status_id, author id) whose author has no snapshot (other_id null).
    The anti joins run after de-duplication, and the popular account that
    most edges point to is a known one, so its rows leave at the first join.
    """
    known = known_accounts(accounts)
    pairs = follow_edges.select("src_id", "dst_id").distinct()
    src_missing = (pairs.join(known.withColumnRenamed("user_id", "src_id"), "src_id", "left_anti")
                   .select(F.lit(KIND_EDGE_SRC).alias("kind"), F.col("src_id").alias("row_key"),
                           F.col("dst_id").alias("other_id"), F.col("src_id").alias("missing_id")))
    dst_missing = (pairs.join(known.withColumnRenamed("user_id", "dst_id"), "dst_id", "left_anti")
                   .select(F.lit(KIND_EDGE_DST).alias("kind"), F.col("src_id").alias("row_key"),
                           F.col("dst_id").alias("other_id"), F.col("dst_id").alias("missing_id")))
    authors = (posts.select("status_id", F.col("author.id").alias("author_id"))
               .where(F.col("author_id").isNotNull()).distinct())
    post_missing = (authors.join(known.withColumnRenamed("user_id", "author_id"), "author_id",
                                 "left_anti")
                    .select(F.lit(KIND_POST_AUTHOR).alias("kind"), F.col("status_id").alias("row_key"),
                            F.lit(None).cast("bigint").alias("other_id"),
                            F.col("author_id").alias("missing_id")))
    return src_missing.unionByName(dst_missing).unionByName(post_missing)
