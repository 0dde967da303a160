"""Streaming ingest and harvest, stopped and restarted between file drops."""

from __future__ import annotations

from pyspark.sql import functions as F

from follownet.operators import search
from follownet.sources import current_posts, current_profiles, edge_list
from follownet.streaming import ingest as streams
from tests.conftest import hand_tables, rows, ts


def _drops(df, landing, cuts):
    """Write the rows between successive fetch-time cuts as separate files."""
    bounds = [None] + cuts + [None]
    for i in range(len(bounds) - 1):
        part = df
        if bounds[i] is not None:
            part = part.where(F.col("fetched_at") >= bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("fetched_at") < bounds[i + 1])
        yield lambda p=part, k=i: p.coalesce(1).write.parquet(f"{landing}/drop_{k}")


def _run(drops, start):
    for drop in drops:
        drop()
        query = start()
        query.awaitTermination()


def test_post_stream_keeps_newest_fetch(spark, tmp_path):
    posts = hand_tables(spark)["posts"]
    land, table, ckpt = (str(tmp_path / n) for n in ("land", "table", "ckpt"))
    # the newer fetch of post 104 arrives first, the older one later
    _run(_drops(posts, land, [ts(150)]),
         lambda: streams.start_post_ingest(spark, land, table, ckpt, 1))
    stored = streams.read_post_table(spark, table)
    assert stored.columns == ["status_id", "user_id", "text", "retweet_count", "created_at", "fetched_at"]
    got = {r["status_id"]: r for r in stored.collect()}
    assert len(got) == 7 and got[104]["retweet_count"] == 0


def test_edge_stream_keeps_first_position(spark, tmp_path):
    edges = hand_tables(spark)["follow_edges"]
    land, table, ckpt = (str(tmp_path / n) for n in ("land", "table", "ckpt"))
    _run(_drops(edges, land, [ts(6)]),
         lambda: streams.start_edge_ingest(spark, land, table, ckpt, 1))
    expected = rows(edge_list(edges).select("src_id", "dst_id", "list_pos"))
    assert rows(streams.read_edge_table(spark, table)) == expected


def test_profile_stream_never_regresses(spark, tmp_path):
    accounts = hand_tables(spark)["accounts"]
    land, table, ckpt = (str(tmp_path / n) for n in ("land", "table", "ckpt"))
    newest_first = accounts.withColumn("_late", F.col("fetched_at") < ts(10))
    landing = [lambda: newest_first.where(~F.col("_late")).drop("_late").write.parquet(f"{land}/a"),
               lambda: newest_first.where(F.col("_late")).drop("_late").write.parquet(f"{land}/b")]
    _run(landing, lambda: streams.start_profile_ingest(spark, land, table, ckpt, 1))
    stored = streams.read_profile_table(spark, table)
    assert stored.columns == ["user_id", "screen_name", "followers_count", "is_protected", "latest_status_text",
                              "fetched_at"]
    got = {r["user_id"]: r for r in stored.collect()}
    expected = {r["user_id"]: r for r in current_profiles(accounts).collect()}
    assert {k: (v["screen_name"], v["followers_count"]) for k, v in got.items()} == \
        {k: (v["screen_name"], v["followers_count"]) for k, v in expected.items()}


def test_streaming_harvest_reports_each_post_once(spark, tmp_path):
    tables = hand_tables(spark)
    posts = tables["posts"]
    profiles = current_profiles(tables["accounts"])
    out, land, ckpt = (str(tmp_path / n) for n in ("out", "land", "ckpt"))
    _run(_drops(posts, land, [ts(104), ts(150)]),
         lambda: streams.start_keyword_harvest(spark, land, out, ckpt, tables["search_terms"],
                                               profiles, 1))
    got = rows(streams.read_harvest(spark, out))
    cur = current_posts(posts)
    expected = rows(search.search_records(
        search.search_statuses(search.keyword_terms(tables["search_terms"]), cur, profiles),
        cur, profiles))
    assert got == expected


def test_streaming_harvest_stores_a_text_once_for_all_its_keywords(spark, tmp_path):
    tables = hand_tables(spark)
    out, land, ckpt = (str(tmp_path / n) for n in ("out", "land", "ckpt"))
    tables["posts"].where("status_id = 101").write.parquet(land)
    terms = spark.createDataFrame([("spark",), ("meetup",), ("today",)], "keyword string")
    streams.start_keyword_harvest(spark, land, out, ckpt, terms, current_profiles(tables["accounts"])).awaitTermination()
    assert rows(streams.read_harvest(spark, out), "keyword", "status_id") == [("meetup", 101), ("spark", 101), ("today", 101)]
    assert spark.read.parquet(f"{out}/records").count() == 1


def test_two_streams_share_a_table(spark, tmp_path):
    posts = hand_tables(spark)["posts"]
    table = str(tmp_path / "table")
    for name, part in (("a", posts.where("status_id < 104")), ("b", posts.where("status_id >= 104"))):
        part.write.parquet(str(tmp_path / name))
        streams.start_post_ingest(spark, str(tmp_path / name), table, str(tmp_path / f"ckpt_{name}")).awaitTermination()
    assert streams.read_post_table(spark, table).count() == 7


def test_keyword_added_at_a_restart_finds_earlier_posts_too(spark, tmp_path):
    tables = hand_tables(spark)
    posts, profiles = tables["posts"], current_profiles(tables["accounts"])
    out, land, ckpt = (str(tmp_path / n) for n in ("out", "land", "ckpt"))
    for part, words in ((posts.where("status_id < 104"), ["spark meetup"]),
                        (posts.where("status_id >= 104"), ["spark meetup", "spark"])):
        part.write.mode("append").parquet(land)
        terms = spark.createDataFrame([(w,) for w in words], "keyword string")
        streams.start_keyword_harvest(spark, land, out, ckpt, terms, profiles).awaitTermination()
    assert rows(streams.read_harvest(spark, out), "keyword", "status_id") == [
        ("spark", 101), ("spark", 102), ("spark", 104), ("spark", 106), ("spark meetup", 101), ("spark meetup", 106)]


def test_restart_without_new_keywords_leaves_earlier_posts_alone(spark, tmp_path):
    tables = hand_tables(spark)
    posts, profiles = tables["posts"], current_profiles(tables["accounts"])
    out, land, ckpt = (str(tmp_path / n) for n in ("out", "land", "ckpt"))
    terms = spark.createDataFrame([("spark",), ("...",), (None,)], "keyword string")
    for part in (posts.where("status_id < 104"), posts.where("status_id >= 104")):
        part.write.mode("append").parquet(land)
        streams.start_keyword_harvest(spark, land, out, ckpt, terms, profiles).awaitTermination()
    assert rows(streams.read_harvest(spark, out), "keyword", "status_id") == [
        ("spark", 101), ("spark", 102), ("spark", 104), ("spark", 106)]
    # one folder for each of the two micro-batches, none for a second search of the earlier posts
    assert len(list((tmp_path / "out" / "records").glob("batch=*"))) == 2
