"""Follower counts across an account's profile snapshots.

The crawl decides at hop 1 whether an account is a celebrity from its
current follower count. Between crawls an account can move across that
threshold, which changes who counts as a friend. ``follower_drift`` reports,
per account, how its follower count moved from its first snapshot to its
newest and whether it crossed the threshold on the way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.operators.filters import DEFAULT_MAX_FOLLOWERS

BECAME_CELEBRITY = "became_celebrity"
LEFT_CELEBRITY = "left_celebrity"
CROSSED_AND_RETURNED = "crossed_and_returned"
STEADY = "steady"


def follower_drift(accounts: DataFrame, max_followers: int = DEFAULT_MAX_FOLLOWERS) -> DataFrame:
    """One row per account: snapshot count, first and newest follower counts, range, crossing.

    ``accounts`` holds raw profile snapshots (user_id, followers_count,
    fetched_at); rows with the same user_id and fetched_at are copies of one
    snapshot and count once. ``crossing`` is ``became_celebrity`` when the
    first snapshot has at most ``max_followers`` followers and the newest has
    more, ``left_celebrity`` for the reverse, ``crossed_and_returned`` when
    first and newest are on the same side but some snapshot is on the other,
    and ``steady`` otherwise.

    It is a single grouped aggregate: ``count_distinct`` on fetch times plus
    ``min_by``/``max_by``/``min``/``max``, all insensitive to copies. Spark
    pre-aggregates per map task on (user_id, fetched_at) and again on user_id,
    so an account with a huge share of all snapshots ships one partial row
    per task, not its rows.
    """
    limit = F.lit(max_followers)
    per_user = (accounts.groupBy("user_id")
                .agg(F.count_distinct("fetched_at").alias("snapshots"),
                     F.min_by("followers_count", "fetched_at").alias("first_followers"),
                     F.max_by("followers_count", "fetched_at").alias("last_followers"),
                     F.min("followers_count").alias("min_followers"),
                     F.max("followers_count").alias("max_followers")))
    first_above = F.col("first_followers") > limit
    last_above = F.col("last_followers") > limit
    spans = (F.col("min_followers") <= limit) & (F.col("max_followers") > limit)
    crossing = (F.when(~first_above & last_above, F.lit(BECAME_CELEBRITY))
                .when(first_above & ~last_above, F.lit(LEFT_CELEBRITY))
                .when(spans, F.lit(CROSSED_AND_RETURNED))
                .otherwise(F.lit(STEADY)))
    return per_user.select(
        "user_id", F.col("snapshots").cast("bigint").alias("snapshots"),
        "first_followers", "last_followers",
        (F.col("last_followers") - F.col("first_followers")).alias("change"),
        "min_followers", "max_followers", crossing.alias("crossing"))
