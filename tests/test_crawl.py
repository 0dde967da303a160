"""The two-hop crawl on the hand-traced graph, with both fan-out settings."""

from __future__ import annotations

from pyspark.sql import functions as F

from follownet.operators import graph, seeds, timelines
from follownet.operators.graph import EgoNetwork
from follownet.plans import exports, network
from follownet.sinks import text as text_sink
from follownet.sources import CrawlTables
from tests.conftest import rows


def _net(spark, hand_dir, fanout=2):
    t = CrawlTables(spark, hand_dir)
    accepted = seeds.accepted_seeds(t.seed_requests, t.crawl_profiles)
    return t, EgoNetwork(accepted, t.crawl_profiles, t.edges, fanout=fanout)


def test_first_hop_drops_celebrities_only(spark, hand_dir):
    _, net = _net(spark, hand_dir)
    # cat (1001 followers) is dropped; bob with exactly 1000 stays; dan
    # (protected, no status) stays at hop 1
    assert rows(net.hop1, "user_id") == [(2,), (4,), (5,), (6,), (10,)]


def test_followers_and_friends(spark, hand_dir):
    t, net = _net(spark, hand_dir)
    assert rows(graph.follower_ids(net.seeds, t.edges), "follower_id") == [
        (2,), (3,), (4,), (6,), (7,), (10,)]
    assert rows(net.friends, "friend_id", "expand") == [
        (2, True), (4, False), (6, True), (10, True)]


def test_adjacency_keeps_empty_keys(spark, hand_dir):
    _, net = _net(spark, hand_dir)
    adj = {r["key_id"]: r["follows"] for r in net.adjacency.collect()}
    assert adj == {1: [2, 4, 5, 6, 10], 2: [3], 6: [], 10: [1, 11]}


def test_second_hop_caps_before_status_test(spark, hand_dir):
    _, net = _net(spark, hand_dir, fanout=2)
    assert rows(net.hop2, "src_id", "dst_id") == [(2, 3), (10, 1), (10, 11)]
    assert rows(net.universe, "user_id") == [(u,) for u in (1, 2, 3, 4, 5, 6, 10, 11)]


def test_second_hop_without_cap(spark, hand_dir):
    _, net = _net(spark, hand_dir, fanout=0)
    assert rows(net.hop2, "src_id", "dst_id") == [
        (2, 1), (2, 3), (2, 9), (6, 1), (10, 1), (10, 11)]
    assert rows(net.universe, "user_id") == [(u,) for u in (1, 2, 3, 4, 5, 6, 9, 10, 11)]


def test_edge_set_hops_and_counts(spark, hand_dir):
    _, net = _net(spark, hand_dir)
    hops = rows(net.edge_set, "src_id", "dst_id", "hop")
    assert hops == [(1, 2, 1), (1, 4, 1), (1, 5, 1), (1, 6, 1), (1, 10, 1),
                    (2, 3, 2), (10, 1, 2), (10, 11, 2)]
    assert rows(net.counts) == [(1, 4, 8)]


def test_timelines_of_the_universe(spark, hand_dir):
    t, net = _net(spark, hand_dir)
    got = timelines.universe_timelines(net.universe, t.posts, t.crawl_profiles, limit=2)
    assert rows(got, "status_id") == [(102,), (103,), (104,), (107,)]


def test_request_states(spark):
    from tests.conftest import hand_tables
    tables = hand_tables(spark)
    requests = spark.createDataFrame(
        [("ANN",), ("  @cat\t",), ("fay",), ("nobody",), ("",), ("ann",)], "screen_name string")
    from follownet.sources import current_profiles
    got = rows(seeds.resolve_seeds(requests, current_profiles(tables["accounts"])))
    assert got == [("", None, "not_found"), ("ANN", 1, "ok"), ("ann", 1, "ok"), ("cat", 3, "ok"),
                   ("fay", 6, "no_status"), ("nobody", None, "not_found")]


def test_many_seeds_equal_union_of_single_seed_runs(spark, hand_dir):
    t = CrawlTables(spark, hand_dir)
    all_seeds = spark.createDataFrame([(1,), (2,), (10,)], "seed_id bigint")
    together = rows(EgoNetwork(all_seeds, t.crawl_profiles, t.edges).universe)
    apart = []
    for s in (1, 2, 10):
        one = spark.createDataFrame([(s,)], "seed_id bigint")
        apart += rows(EgoNetwork(one, t.crawl_profiles, t.edges).universe)
    assert together == sorted(apart)


def test_repartitioned_inputs_change_nothing(spark, hand_dir):
    t = CrawlTables(spark, hand_dir)
    accepted = seeds.accepted_seeds(t.seed_requests, t.crawl_profiles)
    base = rows(EgoNetwork(accepted, t.crawl_profiles, t.edges).adjacency.select(
        "seed_id", "key_id", F.array_join("follows", ",")))
    shuffled = rows(EgoNetwork(accepted.repartition(5), t.crawl_profiles.repartition(3),
                               t.edges.repartition(7)).adjacency.select(
        "seed_id", "key_id", F.array_join("follows", ",")))
    assert base == shuffled


def test_crawl_exports(spark, hand_dir, tmp_path):
    t = CrawlTables(spark, hand_dir)
    run = exports.run_ego_crawl(t, str(tmp_path / "run"), limit=2)
    pairs = rows(text_sink.read_lines(spark, run.friends_dir))
    assert pairs == [("1,10",), ("1,2",), ("1,4",), ("1,6",)]
    blocks = {r["key_id"]: r["block"] for r in
              spark.read.parquet(str(tmp_path / "run" / "adjacency_blocks")).collect()}
    assert blocks[6] == "key:User{id=6, screenName=fay}"
    assert blocks[2] == "key:User{id=2, screenName=bob}\nfollows:User{id=3, screenName=cat}"
    lines = [r["line"] for r in text_sink.read_lines(spark, run.statuses_dir).collect()]
    assert "1,Status{id=102, text=say sparknow please}" in lines
    summary = {r["user_id"]: r for r in run.summary.collect()}
    assert summary[1]["is_seed"] and summary[1]["in_hop2"] and summary[1]["n_posts"] == 2
    assert summary[4]["is_friend"] and summary[4]["n_posts"] == 0
    assert summary[11]["in_hop2"] and not summary[11]["in_hop1"]


def test_seeds_that_reach_the_same_accounts_share_rows(spark):
    """Accounts 1 to 60 follow 100, which follows 200 to 239 and account 1."""
    follows = [(s, 100) for s in range(1, 61)] + [(100, u) for u in [1, *range(200, 240)]]
    levels = []

    def keep(df):
        levels.append(df)
        return df

    found = rows(graph.reachable(spark.range(1, 61).toDF("seed_id"), spark.createDataFrame(follows, "src_id bigint, dst_id bigint"),
                                 depth=2, cut_lineage=keep))
    assert found == sorted([(s, 100, 1) for s in range(1, 61)] + [(s, 1, 2) for s in range(2, 61)]
                           + [(s, u, 2) for s in range(1, 61) for u in range(200, 240)])
    assert levels[2].count() < 10 * 41


def test_reach_matches_brute_force(spark, hand_dir):
    t = CrawlTables(spark, hand_dir)
    seeds_df = spark.createDataFrame([(1,), (6,)], "seed_id bigint")
    got = rows(graph.reachable(seeds_df, t.edges, depth=2))
    adj = {}
    for r in t.edges.collect():
        adj.setdefault(r["src_id"], set()).add(r["dst_id"])
    expected = []
    for s in (1, 6):
        dist, frontier = {s: 0}, {s}
        for d in (1, 2):
            frontier = {v for u in frontier for v in adj.get(u, ())} - set(dist)
            dist.update({v: d for v in frontier})
        expected += [(s, u, d) for u, d in dist.items() if u != s]
    assert got == sorted(expected)
    estimate = {r["seed_id"]: (r["direct"], r["reach"]) for r in
                graph.two_hop_reach(seeds_df, t.edges).collect()}
    assert estimate[1] == (6, len([e for e in expected if e[0] == 1]))
    assert estimate[6] == (3, len([e for e in expected if e[0] == 6]))


def test_network_jobs_run_on_a_table_folder(spark, hand_dir):
    assert rows(network.mutual_friends(spark, hand_dir)) == [(1, 2), (1, 4), (1, 6), (1, 10)]
    assert rows(network.following(spark, hand_dir), "user_id", "position") == [
        (2, 0), (3, 1), (4, 2), (5, 3), (6, 4), (10, 5)]


def test_ranked_within_matches_a_plain_window(spark):
    from pyspark.sql import Window

    from follownet.operators.ranking import ranked_within
    # one hot key holding most rows, a few small keys, made up for the test
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 7).alias("k"),
        ((F.col("id") * 7919) % 100003).alias("v"), "id")
    got = rows(ranked_within(df, "k", [F.col("v").desc(), F.col("id")], num_partitions=6),
               "k", "id", "rank")
    w = Window.partitionBy("k").orderBy(F.col("v").desc(), F.col("id"))
    expected = rows(df.withColumn("rank", F.row_number().over(w)), "k", "id", "rank")
    assert got == expected


def test_uncapped_following_ids_rank_every_followee(spark, hand_dir):
    t = CrawlTables(spark, hand_dir)
    got = rows(graph.following_ids(t.edges, fanout=0).where("src_id = 2"), "dst_id", "rank")
    assert got == [(1, 4), (3, 1), (8, 2), (9, 3)]
