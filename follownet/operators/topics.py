"""Words that set a group of accounts apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from follownet.functions.text import word_tokens
from follownet.operators.timelines import readable_authors
from follownet.session import stored

DEFAULT_TOPICS = 20


def terms_used(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """(user_id, term): every word of every readable author, once; a null term if one has posts without words."""
    return (posts.join(readable_authors(profiles), "user_id", "left_semi")
            .select("user_id", F.explode_outer(word_tokens(F.col("text"))).alias("term")).distinct())


def friend_topics(friends: DataFrame, posts: DataFrame, profiles: DataFrame, limit: int = DEFAULT_TOPICS,
                  least_friends: int = 2) -> DataFrame:
    """(seed_id, term, friends, score, rank): words that a seed's friends share and few others use.

    ``friends`` has (seed_id, friend_id), ``posts`` is the clean post table. The
    score is the number of friends who use the word, times the logarithm of how
    rare it is among all accounts with posts. A word that all accounts use scores 0.
    Equal scores rank by the word.
    """
    used = stored(terms_used(posts, profiles), "terms_used")
    accounts = used.select("user_id").distinct().count()
    known_by = stored(used.where("term IS NOT NULL").groupBy("term").agg(F.count(F.lit(1)).alias("df")), "term_accounts")
    members = stored(friends.select("seed_id", F.col("friend_id").alias("user_id")), "friends")
    shared = stored(members.join(used.where("term IS NOT NULL"), "user_id").groupBy("seed_id", "term")
                    .agg(F.count(F.lit(1)).alias("friends")).where(F.col("friends") >= least_friends), "shared_terms")
    best = Window.partitionBy("seed_id").orderBy(F.col("score").desc(), "term")
    rarity = F.log(F.lit(accounts).cast("double") / F.col("df"))
    return (shared.join(known_by, "term")
            .select("seed_id", "term", "friends", F.round(F.col("friends") * rarity, 6).alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= F.lit(limit)))
