"""Readers: JSON exports and followee-id lists load into the same tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from follownet.operators import search, seeds
from follownet.operators.graph import EgoNetwork
from follownet.sources import (CrawlTables, FollowEdges, crawl_profiles, current_posts,
                               current_profiles,
                               edge_list, followee_list_edges, read_followee_lists,
                               read_json_table)
from tests.conftest import rows

TABLES = ["accounts", "follow_edges", "posts", "seed_requests", "search_terms"]


def as_text(df):
    """Sorted printed rows: comparable even with nulls and nested values."""
    return sorted(repr(tuple(r)) for r in df.collect())


def test_json_exports_give_the_same_results(spark, sf_small, tmp_path):
    t = CrawlTables(spark, sf_small)
    js = {}
    for name in TABLES:
        path = str(tmp_path / name)
        (t.raw(name).write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
         .json(path))
        js[name] = read_json_table(spark, path, name)

    for name in TABLES:
        assert as_text(js[name]) == as_text(t.raw(name)), name

    prof = crawl_profiles(js["accounts"])
    net = EgoNetwork(seeds.accepted_seeds(js["seed_requests"], prof), prof,
                     edge_list(js["follow_edges"]))
    ref = EgoNetwork(seeds.accepted_seeds(t.seed_requests, t.crawl_profiles), t.crawl_profiles,
                     t.edges)
    assert rows(net.universe) == rows(ref.universe) and rows(ref.universe)
    assert as_text(net.adjacency) == as_text(ref.adjacency)

    terms = search.keyword_terms(js["search_terms"])
    got = search.search_statuses(terms, current_posts(js["posts"]),
                                 current_profiles(js["accounts"]))
    want = search.search_statuses(search.keyword_terms(t.search_terms), t.posts, t.profiles)
    assert as_text(got) == as_text(want) and as_text(want)


def test_followee_lists_explode_in_list_order(spark, tmp_path):
    # Made-up id lists: account 1 fetched in two pages, account 2 lists id 7
    # twice, account 3 has an empty list and account 4 a null one.
    t0, t1 = datetime(2025, 1, 1), datetime(2025, 2, 1)
    lists = spark.createDataFrame(
        [(1, [5, 6], 0, t0), (1, [9], 2, t0), (2, [7, 8, 7], None, t1), (3, [], 0, t1),
         (4, None, 0, t1)],
        "src_id bigint, ids array<bigint>, first_pos bigint, fetched_at timestamp")
    assert rows(followee_list_edges(lists)) == [
        (1, 5, 0, t0), (1, 6, 1, t0), (1, 9, 2, t0),
        (2, 7, 0, t1), (2, 7, 2, t1), (2, 8, 1, t1)]
    lists.write.json(str(tmp_path / "lists"))
    read = read_followee_lists(spark, str(tmp_path / "lists"))
    assert rows(edge_list(read)) == [
        (1, 5, 0, t0), (1, 6, 1, t0), (1, 9, 2, t0), (2, 7, 0, t1), (2, 8, 1, t1)]


def test_restricting_raw_edges_equals_restricting_the_edge_list(spark, data_root):
    t = CrawlTables(spark, f"{data_root}/odd")
    # Accounts that follow or are followed a lot, plus ids that occur nowhere.
    accounts = (t.follow_edges.select(F.col("src_id").alias("user_id"))
                .unionByName(t.follow_edges.select(F.col("dst_id").alias("user_id")))
                .groupBy("user_id").count().orderBy(F.desc("count"), "user_id").limit(25)
                .select("user_id")
                .unionByName(spark.createDataFrame([(-1,), (10**15,)], "user_id bigint")))
    raw, clean = FollowEdges(t.follow_edges, clean=False), FollowEdges.of(t.edges)
    assert as_text(raw.from_accounts(accounts, "user_id")) == as_text(
        clean.from_accounts(accounts, "user_id"))
    assert as_text(raw.to_accounts(accounts, "user_id")) == as_text(
        clean.to_accounts(accounts, "user_id"))
    assert as_text(raw.all()) == as_text(t.edges)


def test_created_date_is_the_utc_date_in_any_session(spark):
    posts = spark.sql("""SELECT 1L AS status_id, struct(1L AS id, 'a' AS screen_name) AS author, 't' AS text, '' AS source,
        0 AS retweet_count, array('x') AS mentions, 0L AS in_reply_to_status_id, 'en' AS lang,
        timestamp_seconds(1735783200) AS created_at, timestamp_seconds(1735783200) AS fetched_at""")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        date = current_posts(posts).select("created_date").first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert date.isoformat() == "2025-01-02"
