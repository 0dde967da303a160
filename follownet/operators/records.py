"""Labels and serialised records of profiles and posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.functions.payloads import (json_payload, lookup_label, post_label,
                                          search_label, status_payload, user_payload)
from follownet.functions.text import flatten_text


def label_users_search(profiles: DataFrame) -> DataFrame:
    """(user_id, label): ``@NAME - <latest status text>``, or ``@NAME``."""
    return profiles.select("user_id", search_label(F.col("screen_name"),
                                                   F.col("latest_status_text"),
                                                   F.col("has_status")).alias("label"))


def label_users_lookup(profiles: DataFrame) -> DataFrame:
    """(user_id, label): ``Protected User: @NAME`` or the ``User{...}`` payload."""
    return profiles.select("user_id", lookup_label(F.col("user_id"), F.col("screen_name"),
                                                   F.col("is_protected")).alias("label"))


def label_statuses(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """(status_id, label): ``@AUTHOR - TEXT`` with the text uncleaned.

    Posts whose author has no current profile give no row.
    """
    names = profiles.select("user_id", "screen_name")
    return (posts.select("status_id", "user_id", "text").join(names, "user_id")
            .select("status_id", post_label(F.col("screen_name"), F.col("text")).alias("label")))


def status_records_json(posts: DataFrame) -> DataFrame:
    """(user_id, status_id, payload): the post as a JSON object."""
    payload = json_payload(F.col("status_id"), F.col("user_id"), F.col("text"), F.col("source"),
                           F.col("retweet_count"), F.col("mentions"), F.col("created_at"))
    return posts.select("user_id", "status_id", payload.alias("payload"))


def status_records_text(posts: DataFrame) -> DataFrame:
    """(user_id, status_id, payload, line): ``Status{id, text}`` and its clean line.

    ``line`` is ``USER_ID,PAYLOAD`` with line feeds and quotes deleted and
    tabs turned into spaces; commas in the text are not escaped.
    """
    payload = status_payload(F.col("status_id"), F.col("text"))
    line = flatten_text(F.concat_ws(",", F.col("user_id").cast("string"), payload))
    return posts.select("user_id", "status_id", payload.alias("payload"), line.alias("line"))


def user_records_json(profiles: DataFrame) -> DataFrame:
    """(user_id, payload): the current profile as a JSON object."""
    payload = json_payload(F.col("user_id"), F.col("screen_name"), F.col("name"),
                           F.col("description"), F.col("followers_count"),
                           F.col("is_protected"), F.col("latest_status_text"))
    return profiles.select("user_id", payload.alias("payload"))


def user_records_text(profiles: DataFrame) -> DataFrame:
    """(user_id, payload): ``User{id, screenName}`` cleaned for line output."""
    payload = flatten_text(user_payload(F.col("user_id"), F.col("screen_name")))
    return profiles.select("user_id", payload.alias("payload"))
