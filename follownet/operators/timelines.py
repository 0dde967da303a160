"""Newest posts per account.

A timeline is a per-key top-k: ``row_number()`` over the author's posts by
descending ``status_id``, kept up to ``limit``. Spark evaluates the limit per
map task before the shuffle (see ``follownet.session.ensure_group_limit``),
so a prolific author contributes at most ``limit`` rows per task to the
exchange, not all of its posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Posts kept per account by the crawl (three pages of 200) and by the
# standalone timeline job (six pages of 200).
CRAWL_TIMELINE_LIMIT = 600
STANDALONE_TIMELINE_LIMIT = 1200


def newest_posts(posts: DataFrame, limit: int) -> DataFrame:
    """(user_id, status_id, rank) for the ``limit`` newest posts per author."""
    w = Window.partitionBy("user_id").orderBy(F.col("status_id").desc())
    return (posts.select("user_id", "status_id", F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= F.lit(limit)))


def readable_authors(profiles: DataFrame) -> DataFrame:
    """user_id of accounts with a current profile that is not protected."""
    return profiles.where(~F.col("is_protected")).select("user_id")


def timelines(posts: DataFrame, profiles: DataFrame, limit: int = CRAWL_TIMELINE_LIMIT,
              authors: DataFrame | None = None) -> DataFrame:
    """Newest ``limit`` posts of every readable author, rank 1 = newest.

    Authors without a profile and protected authors are skipped. When
    ``authors`` (a ``user_id`` column) is given, only those authors are
    returned. Posts are ranked before authors are restricted: the per-author
    limit then runs in every task before the shuffle, and a hot author's posts
    never meet in one task.
    """
    readers = readable_authors(profiles)
    if authors is not None:
        readers = readers.join(authors.select("user_id").distinct(), "user_id", "left_semi")
    return newest_posts(posts, limit).join(readers, "user_id", "left_semi")


def universe_timelines(universe: DataFrame, posts: DataFrame, profiles: DataFrame,
                       limit: int = CRAWL_TIMELINE_LIMIT) -> DataFrame:
    """(seed_id, user_id, status_id) for every readable universe member's posts.

    Each distinct account is ranked once and then joined back to every seed
    that reached it.
    """
    members = universe.select("user_id").distinct()
    ranked = timelines(posts, profiles, limit, authors=members)
    return universe.join(ranked, "user_id").select("seed_id", "user_id", "status_id")
