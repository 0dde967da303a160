"""Versions of a profile over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from follownet.sources.clean import MICROS_PER_DAY

VERSIONED_FIELDS = ["screen_name", "is_protected", "has_status"]


def profile_snapshots(accounts: DataFrame) -> DataFrame:
    """Raw profile fetches with the fields whose changes make a version."""
    return accounts.select("user_id", "fetched_at", "screen_name", "is_protected",
                           F.col("status").isNotNull().alias("has_status"))


def _join_equal_neighbours(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per longest run of rows with equal fields, in order of ``valid_from`` within ``keys``."""
    order = Window.partitionBy(*keys).orderBy("valid_from")
    fields = F.struct(*VERSIONED_FIELDS)
    marked = rows.select(
        "*", F.coalesce(F.lag(fields).over(order) != fields, F.lit(True)).alias("_starts"),
        F.sum("snapshots").over(order).alias("_until"))
    starts = (marked.withColumn("_before", F.col("_until") - F.col("snapshots"))
              .withColumn("_all", F.max("_until").over(Window.partitionBy(*keys))).where("_starts"))
    return starts.withColumn("snapshots", F.coalesce(F.lead("_before").over(order), "_all") - F.col("_before")).drop(
        "_starts", "_until", "_before", "_all")


def profile_versions(snapshots: DataFrame) -> DataFrame:
    """(user_id, version, fields, valid_from, valid_to, snapshots): one row per version.

    ``snapshots`` has one row per account and fetch time. A version is a longest
    run of an account's snapshots with equal fields. Runs are found within each
    account's day first and then joined over its days, so an account that is
    fetched all the time sends few rows to the task that puts its history together.
    """
    rows = snapshots.select(
        "user_id", *VERSIONED_FIELDS, F.col("fetched_at").alias("valid_from"), F.lit(1).cast("bigint").alias("snapshots"),
        F.floor(F.unix_micros("fetched_at") / MICROS_PER_DAY).alias("_day"))
    versions = _join_equal_neighbours(_join_equal_neighbours(rows, ["user_id", "_day"]).drop("_day"), ["user_id"])
    order = Window.partitionBy("user_id").orderBy("valid_from")
    return versions.select("user_id", F.row_number().over(order).alias("version"), *VERSIONED_FIELDS, "valid_from",
                           F.lead("valid_from").over(order).alias("valid_to"), "snapshots")
