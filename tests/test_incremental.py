"""Keyed upserts, batch-wise friend pairs and the resumable crawl."""

from __future__ import annotations

from pyspark.sql import functions as F

from follownet.operators import seeds
from follownet.operators.graph import EgoNetwork
from follownet.plans import incremental
from follownet.sinks import tables
from follownet.sinks.tables import merge_latest
from follownet.sources import CrawlTables
from tests.conftest import hand_tables, rows, ts


def test_upsert_keeps_newest_and_replays_change_nothing(spark, tmp_path):
    accounts = hand_tables(spark)["accounts"]
    table = str(tmp_path / "profiles")
    newer = accounts.where(F.col("fetched_at") >= ts(10))
    older = accounts.where(F.col("fetched_at") < ts(10))
    incremental.upsert_profiles(newer, table)
    incremental.upsert_profiles(older, table)   # older rows arrive later
    incremental.upsert_profiles(older, table)   # and are replayed
    got = {r["user_id"]: r for r in incremental.read_profiles(spark, table).collect()}
    assert len(got) == 12
    assert got[1]["followers_count"] == 50 and got[3]["screen_name"] == "cat"


def test_merge_rewrites_only_touched_parts_and_finishes_a_stopped_one(spark, tmp_path):
    table = str(tmp_path / "numbers")

    def merge(ids: range, version: int) -> None:
        merge_latest(spark.range(ids.start, ids.stop).withColumn("version", F.lit(version)), table, ["id"], "version")

    def files() -> dict[str, set[str]]:
        return {p.name: {f.name for f in p.glob("*.parquet")} for p in (tmp_path / "numbers").glob("part=*")}

    merge(range(100), 1)
    before = files()
    merge(range(7, 8), 2)
    after = files()
    assert len(before) == 16 and sum(before[p] != after[p] for p in before) == 1
    # the state that a merge leaves when it stops before replacing any part
    stopped = spark.read.parquet(table).where("id = 8").select("part").first()["part"]
    (spark.read.parquet(table).where(F.col("part") == stopped).withColumn("version", F.lit(3))
     .write.parquet(f"{table}.merging"))
    merge(range(0), 4)
    got = {r["id"]: (r["version"], r["part"]) for r in spark.read.parquet(table).collect()}
    assert len(got) == spark.read.parquet(table).count() == 100
    assert all(version == (3 if part == stopped else 2 if i == 7 else 1) for i, (version, part) in got.items())
    assert not (tmp_path / "numbers.merging").exists()


def test_posts_are_merged_in_layers_that_are_seldom_rewritten(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "LAYERS_MERGED", 3)
    table, posts = tmp_path / "posts", hand_tables(spark)["posts"]

    def merge(minute: int) -> None:
        text = F.lit(f"fetched at {minute}")
        incremental.upsert_posts(posts.withColumn("fetched_at", F.lit(ts(minute))).withColumn("text", text), str(table))

    def files() -> set[str]:
        return {str(f) for f in table.glob("**/*.parquet")}

    for n, minute in enumerate([5, 9, 7, 8, 8]):
        before = files()
        merge(minute)
        assert before < files()
        (table / "layer=0-99").mkdir(exist_ok=True)   # left by a merge that was stopped
        got = incremental.read_posts(spark, str(table)).collect()
        assert len(got) == posts.select("status_id").distinct().count()
        assert {r["text"] for r in got} == {f"fetched at {5 if n == 0 else 9}"}
    assert {f.name for f in table.glob("layer=*") if (f / "_SUCCESS").exists()} == {
        "layer=0-0", "layer=1-1", "layer=0-2", "layer=3-3", "layer=4-4"}


def test_friend_pairs_start_from_stored_seeds(spark, hand_dir, tmp_path, monkeypatch):
    """Only then does Spark know how few they are, and filter the edges before it shuffles them."""
    plans = []

    def network(accepted, *rest):
        plans.append(accepted._jdf.queryExecution().executedPlan().toString())
        return EgoNetwork(accepted, *rest)

    monkeypatch.setattr(incremental, "EgoNetwork", network)
    t = CrawlTables(spark, hand_dir)
    incremental.merge_friend_pairs(t.seed_requests, t.crawl_profiles, t.graph, str(tmp_path / "pairs"), "m1")
    assert len(plans) == 1 and "FileScan" in plans[0] and "Exchange" not in plans[0]


def test_friend_pairs_merge_batches(spark, hand_dir, tmp_path):
    t = CrawlTables(spark, hand_dir)
    store = str(tmp_path / "pairs")
    batch1 = spark.createDataFrame([("ann",)], "screen_name string")
    batch2 = spark.createDataFrame([("ANN",), ("bob",)], "screen_name string")
    incremental.merge_friend_pairs(batch1, t.crawl_profiles, t.edges, store, "m1")
    incremental.merge_friend_pairs(batch2, t.crawl_profiles, t.edges, store, "m2")
    incremental.merge_friend_pairs(batch2, t.crawl_profiles, t.edges, store, "m2")
    both = spark.createDataFrame([("ann",), ("bob",)], "screen_name string")
    accepted = seeds.accepted_seeds(both, t.crawl_profiles)
    expected = rows(EgoNetwork(accepted, t.crawl_profiles, t.edges).friends, "seed_id", "friend_id")
    assert rows(incremental.read_friend_pairs(spark, store)) == expected


def test_resumable_crawl_equals_uninterrupted_run(spark, hand_dir, tmp_path):
    t = CrawlTables(spark, hand_dir)
    accepted = spark.createDataFrame([(s,) for s in (1, 2, 6, 10, 11)], "seed_id bigint")
    store = str(tmp_path / "crawl")
    partial = incremental.resumable_crawl(accepted, t.crawl_profiles, t.edges, store,
                                          n_batches=4, max_batches=1)
    full = incremental.resumable_crawl(accepted, t.crawl_profiles, t.edges, store, n_batches=4)
    again = incremental.resumable_crawl(accepted, t.crawl_profiles, t.edges, store, n_batches=4)
    expected = rows(EgoNetwork(accepted, t.crawl_profiles, t.edges).universe)
    assert partial.count() < len(expected)
    assert rows(full) == expected and rows(again) == expected


def test_resumed_crawl_takes_new_seeds_and_any_batch_count(spark, hand_dir, tmp_path):
    t = CrawlTables(spark, hand_dir)
    ids = [(s,) for s in (1, 2, 6, 10, 11)]
    store = str(tmp_path / "crawl")
    first = spark.createDataFrame(ids[:4], "seed_id bigint")
    incremental.resumable_crawl(first, t.crawl_profiles, t.edges, store, n_batches=4, max_batches=1)
    everyone = spark.createDataFrame(ids, "seed_id bigint")
    got = incremental.resumable_crawl(everyone, t.crawl_profiles, t.edges, store, n_batches=2)
    assert rows(got) == rows(EgoNetwork(everyone, t.crawl_profiles, t.edges).universe)


def test_new_seeds_of_a_resumed_crawl_see_edges_that_arrived_since(spark, hand_dir, tmp_path):
    t = CrawlTables(spark, hand_dir)
    store = str(tmp_path / "crawl")
    first, everyone = (spark.createDataFrame([(s,) for s in ids], "seed_id bigint") for ids in ((1,), (1, 2)))
    incremental.resumable_crawl(first, t.crawl_profiles, t.edges.where("src_id <> 2"), store, n_batches=2)
    got = incremental.resumable_crawl(everyone, t.crawl_profiles, t.edges, store, n_batches=2).where("seed_id = 2")
    expected = rows(EgoNetwork(everyone.where("seed_id = 2"), t.crawl_profiles, t.edges).universe)
    assert rows(got) == expected and len(expected) > 1
