"""How often keywords are mentioned over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keyword_trends(matches: DataFrame, days_before: int = 7) -> DataFrame:
    """(keyword, day, posts, authors, week_before): one row per keyword and day.

    ``matches`` has (keyword, user_id, day), one row per matching post. A keyword's
    days go from its first to its last match without a gap. ``week_before`` is the
    average number of posts over the ``days_before`` days before, or as many as
    there are; it is null on the first day.
    """
    daily = matches.groupBy("keyword", "day").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("authors"))
    days = daily.groupBy("keyword").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    before = Window.partitionBy("keyword").orderBy("day").rowsBetween(-days_before, -1)
    return (days.join(daily, ["keyword", "day"], "left")
            .select("keyword", "day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("posts", "authors")])
            .withColumn("week_before", F.avg("posts").over(before)))
