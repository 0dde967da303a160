"""Trace how keywords pass from account to account along follows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.operators.chains import chain_starts
from follownet.session import stored


def keyword_spread(matches: DataFrame, follow_edges: DataFrame) -> DataFrame:
    """(keyword, user_id, first_id, sources, source_id, origin_id, depth) for every keyword and author.

    ``matches`` (keyword, user_id, status_id) are the posts that mention a keyword.
    An author's sources are the accounts it follows that mentioned the keyword before
    its own first post. It took the keyword up from the latest of them, and
    ``origin_id`` is where the chain of such steps began.

    Only follows between authors of matches are read further than the scan, and the
    tables joined are stored, so prolific authors and popular sources can be split.
    """
    firsts = stored(matches.groupBy("keyword", "user_id").agg(F.min("status_id").alias("first_id")), "first_mentions")
    authors = stored(firsts.select("user_id").distinct(), "keyword_authors")
    follows = stored(follow_edges.select(F.col("src_id").alias("user_id"), F.col("dst_id").alias("source_id"))
                     .join(authors, "user_id", "left_semi")
                     .join(authors.withColumnRenamed("user_id", "source_id"), "source_id", "left_semi")
                     .distinct(), "author_follows")
    earlier = firsts.select("keyword", F.col("user_id").alias("source_id"), F.col("first_id").alias("source_first"))
    sources = (firsts.join(follows, "user_id").join(earlier, ["keyword", "source_id"])
               .where("source_first < first_id").groupBy("keyword", "user_id")
               .agg(F.count(F.lit(1)).alias("sources"), F.max_by("source_id", "source_first").alias("source_id")))
    taken_up = stored(firsts.join(sources, ["keyword", "user_id"], "left"), "keyword_sources")
    links = taken_up.where("source_id IS NOT NULL").select(
        F.struct("keyword", "user_id").alias("node"), F.struct("keyword", F.col("source_id").alias("user_id")).alias("up"))
    origins = chain_starts(links).select("node.keyword", "node.user_id", F.col("start.user_id").alias("origin_id"), "depth")
    return taken_up.join(origins, ["keyword", "user_id"], "left").select(
        "keyword", "user_id", "first_id", F.coalesce("sources", F.lit(0)).cast("bigint").alias("sources"), "source_id",
        F.coalesce("origin_id", "user_id").alias("origin_id"), F.coalesce("depth", F.lit(0)).alias("depth"))
