"""Key parsing, lookups by id and name, profile search and labels."""

from __future__ import annotations

import os

import pytest

from follownet.operators import records, users
from follownet.plans import lookups
from follownet.sources import CrawlTables
from tests.conftest import rows


def test_explode_and_validate_keys(spark, hand_dir):
    t = CrawlTables(spark, hand_dir)
    k = users.validate_keys(users.explode_keys(t.lookup_batches))
    assert rows(k, "batch_id", "token", "key_id", "valid") == [
        (1, "1", 1, True), (1, "2", 2, True),
        (2, "ANN", None, True), (2, "bob", None, True), (2, "nobody", None, True),
        (3, "+7", 7, True), (3, "007", 7, True), (3, "7", 7, True),
        (3, "99999999999999999999", None, False), (3, "x7", None, False)]


def test_lookups_collapse_repeats(spark, hand_dir):
    t = CrawlTables(spark, hand_dir)
    k = users.explode_keys(t.lookup_batches)
    assert rows(users.lookup_by_id(k, t.profiles), "batch_id", "user_id") == [(1, 1), (1, 2), (3, 7)]
    assert rows(users.lookup_by_name(k, t.profiles), "batch_id", "user_id") == [(2, 1), (2, 2)]


def test_lookup_job_labels(spark, hand_dir):
    got = rows(lookups.lookup_users_job(spark, hand_dir))
    assert (1, 1, "User{id=1, screenName=ann}") in got
    assert len(got) == 5


def test_search_users_ranks_by_followers(spark, hand_dir):
    t = CrawlTables(spark, hand_dir)
    got = rows(users.search_users(t.user_queries, t.profiles), "query", "user_id", "rank")
    # "an" is in ann and dan; the empty query matches nothing
    assert got == [("  AN ", 1, 1), ("  AN ", 4, 2)]


def test_labels(spark, hand_dir):
    t = CrawlTables(spark, hand_dir)
    lookup = dict(rows(records.label_users_lookup(t.profiles)))
    assert lookup[4] == "Protected User: @dan"
    assert lookup[2] == "User{id=2, screenName=bob}"
    search = dict(rows(records.label_users_search(t.profiles)))
    assert search[1] == "@ann - hi" and search[6] == "@fay"
    posts = dict(rows(records.label_statuses(t.posts, t.profiles)))
    assert posts[102] == '@ann - say "spark"\nnow\tplease'


def test_payloads(spark, hand_dir):
    import json
    t = CrawlTables(spark, hand_dir)
    js = {r["status_id"]: json.loads(r["payload"]) for r in records.status_records_json(t.posts).collect()}
    assert js[104]["mentions"] == ["ann", "cat"] and js[101]["mentions"] is None
    assert js[102]["text"] == 'say "spark"\nnow\tplease'
    text = {r["status_id"]: r["line"] for r in records.status_records_text(t.posts).collect()}
    assert text[102] == "1,Status{id=102, text=say sparknow please}"
    users_json = {r["user_id"]: json.loads(r["payload"]) for r in records.user_records_json(t.profiles).collect()}
    assert users_json[6]["latest_status_text"] is None and users_json[6]["screen_name"] == "fay"


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_search_users_equals_testing_every_profile(spark, data_root, folder):
    t = CrawlTables(spark, os.path.join(data_root, folder))
    found = users.search_users(t.user_queries, t.profiles, limit=10**6).select("query", "user_id")
    needles = {r["query"]: r["query"].strip().lower() for r in t.user_queries.collect()}
    expected = sorted((q, p["user_id"]) for p in t.profiles.collect() for q, needle in needles.items()
                      if needle and any(needle in (p[c] or "").lower()
                                        for c in ("screen_name", "name", "description")))
    assert rows(found) == expected and expected


PROFILE_COLUMNS = "user_id bigint, followers_count int, screen_name string, name string, description string"


def test_search_users_matches_across_words_and_white_space(spark):
    # Made-up profiles and queries for the test.
    profiles = spark.createDataFrame([
        (1, 5, "ann", "Big  Apple", None), (2, 9, "bob", "big apple", "big apple big apple"),
        (3, 7, "big", "apple", ""), (4, None, "dee", None, " a\tbig applet\n"), (5, 8, None, None, None),
        (6, 7, "banana", "x", "snapple bigger")], PROFILE_COLUMNS)
    queries = spark.createDataFrame([("g apple",), ("G APPLE ",), ("G APPLE ",), ("big  app",), ("nan",), ("a\tb",),
                                     ("ig",), ("x",), ("\u00a0",), ("zzz apple",), (None,)], "query string")
    assert rows(users.search_users(queries, profiles), "query", "user_id", "rank") == [
        ("G APPLE ", 2, 1), ("G APPLE ", 4, 2), ("a\tb", 4, 1), ("big  app", 1, 1),
        ("g apple", 2, 1), ("g apple", 4, 2),
        ("ig", 1, 4), ("ig", 2, 1), ("ig", 3, 2), ("ig", 4, 5), ("ig", 6, 3), ("nan", 6, 1), ("x", 6, 1)]
    assert rows(users.search_users(queries.where("query is null"), profiles)) == []
    assert rows(users.search_users(queries, profiles.limit(0))) == []
