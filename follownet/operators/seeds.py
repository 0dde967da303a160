"""Resolving requested screen names to accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.functions.text import handle_key, normalize_handle

STATE_OK = "ok"
STATE_NO_STATUS = "no_status"
STATE_NOT_FOUND = "not_found"


def name_requests(requests: DataFrame, name_col: str = "screen_name") -> DataFrame:
    """Distinct normalised request names: trimmed, one leading @ removed."""
    return requests.select(normalize_handle(F.col(name_col)).alias("request")).distinct()


def match_names(names: DataFrame, profiles: DataFrame, name_col: str = "request") -> DataFrame:
    """Left-join names to current profiles ignoring case; empty names never match.

    Adds ``user_id`` (null when nothing matches) and ``has_status``. Two
    accounts whose current names differ only in case both match.
    """
    prof = profiles.select(handle_key(F.col("screen_name")).alias("_name_key"),
                           "user_id", "has_status")
    cond = (handle_key(names[name_col]) == prof["_name_key"]) & (names[name_col] != F.lit(""))
    return names.join(prof, cond, "left").drop("_name_key")


def resolve_seeds(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per (request, matched account) with the crawl state.

    Columns: request (normalised, case kept), seed_id (null when not found),
    state: ``ok`` when the profile shows a status, ``no_status`` when it shows
    none, ``not_found`` when no current profile has the name. A bad request
    only yields its own state; it never stops the others.
    """
    matched = match_names(name_requests(requests), profiles)
    state = (F.when(F.col("user_id").isNull(), F.lit(STATE_NOT_FOUND))
             .when(F.col("has_status"), F.lit(STATE_OK))
             .otherwise(F.lit(STATE_NO_STATUS)))
    return matched.select("request", F.col("user_id").alias("seed_id"), state.alias("state"))


def accepted_seeds(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct ``seed_id`` of requests whose state is ``ok``."""
    return (resolve_seeds(requests, profiles).where(F.col("state") == STATE_OK)
            .select("seed_id").distinct())
