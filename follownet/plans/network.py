"""Crawl jobs over a table folder: seeds, hops, friends, adjacency, reach.

Each function reads the raw tables of ``base_dir`` (see
``follownet.sources.CrawlTables``), builds the clean tables and returns one
result of the two-hop crawl for every requested seed at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.operators import drift, filters, graph, seeds, timelines
from follownet.operators.filters import DEFAULT_MAX_FOLLOWERS
from follownet.operators.graph import DEFAULT_FANOUT, EgoNetwork
from follownet.session import fresh_dir, stored
from follownet.sources import CrawlTables


def stored_seeds(t: CrawlTables) -> DataFrame:
    """The accepted seeds, written once to a fresh work folder and read back.

    The crawl restricts the raw edge rows to the rows of the seeds (and of
    their friends) before reducing them to pairs. Read from a stored file,
    the seed set carries its true size, so Spark plans those restrictions as
    broadcast semi joins inside the edge scan whenever the file is under
    ``spark.sql.autoBroadcastJoinThreshold``, and as shuffled joins above it.
    Derived in the same plan, its size estimate would be that of the
    accounts table, and the whole edge table would be shuffled first.
    """
    path = fresh_dir(t.spark, "seeds")
    seeds.accepted_seeds(t.seed_requests, t.crawl_profiles).write.parquet(path)
    return t.spark.read.parquet(path)


def crawl(spark: SparkSession, base_dir: str, max_followers: int = DEFAULT_MAX_FOLLOWERS,
          fanout: int = DEFAULT_FANOUT) -> tuple[CrawlTables, EgoNetwork]:
    """The tables of ``base_dir`` and the lazily built crawl of its accepted seeds."""
    t = CrawlTables(spark, base_dir)
    return t, EgoNetwork(stored_seeds(t), t.crawl_profiles, t.graph, max_followers, fanout)


def resolve_seeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """(request, seed_id, state) for every distinct requested name."""
    t = CrawlTables(spark, base_dir)
    return seeds.resolve_seeds(t.seed_requests, t.profiles)


def seed_request_report(spark: SparkSession, base_dir: str,
                        max_followers: int = DEFAULT_MAX_FOLLOWERS,
                        fanout: int = DEFAULT_FANOUT) -> DataFrame:
    """(request, seed_id, state, n_friends, n_universe): the crawl's run log.

    One row per resolved request, as ``resolve_seeds`` gives it; requests
    whose seed was crawled carry its friend and universe counts, the others
    nulls. Resolution reads the same narrow profile aggregate as the crawl,
    so both share one shuffle of the accounts table.
    """
    t, net = crawl(spark, base_dir, max_followers, fanout)
    resolved = seeds.resolve_seeds(t.seed_requests, t.crawl_profiles)
    ok = F.col("state") == F.lit(seeds.STATE_OK)
    counted = resolved.join(net.counts, "seed_id", "left")
    return counted.select(
        "request", "seed_id", "state",
        F.when(ok, F.col("n_friends")).alias("n_friends"),
        F.when(ok, F.col("n_universe")).alias("n_universe"))


def follower_snapshot_drift(spark: SparkSession, base_dir: str,
                            max_followers: int = DEFAULT_MAX_FOLLOWERS) -> DataFrame:
    """Per account: how its follower count moved across snapshots, against the threshold."""
    t = CrawlTables(spark, base_dir)
    return drift.follower_drift(t.accounts, max_followers)


def drop_celebrities(spark: SparkSession, base_dir: str,
                     max_followers: int = DEFAULT_MAX_FOLLOWERS) -> DataFrame:
    """(user_id, followers_count) of current profiles under the threshold."""
    t = CrawlTables(spark, base_dir)
    return filters.drop_celebrities(t.profiles, max_followers).select("user_id", "followers_count")


def drop_protected(spark: SparkSession, base_dir: str) -> DataFrame:
    """(user_id, screen_name) of accounts whose current profile is public."""
    t = CrawlTables(spark, base_dir)
    return filters.drop_protected(t.profiles).select("user_id", "screen_name")


def keep_with_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """(user_id, latest_status_text) of accounts whose profile shows a status."""
    t = CrawlTables(spark, base_dir)
    return filters.keep_with_status(t.profiles).select("user_id", "latest_status_text")


def following(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles of every account each accepted seed follows, no threshold."""
    t, net = crawl(spark, base_dir)
    fields = ["user_id", "screen_name", "followers_count", "is_protected", "latest_status_text"]
    return graph.following(net.seeds, t.graph, stored(t.profiles.select(*fields), "profiles"))


def follower_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """(seed_id, follower_id) for every accepted seed."""
    t, net = crawl(spark, base_dir)
    return graph.follower_ids(net.seeds, t.graph)


def mutual_friends(spark: SparkSession, base_dir: str,
                   max_followers: int = DEFAULT_MAX_FOLLOWERS) -> DataFrame:
    """(seed_id, friend_id): non-celebrity followees that follow the seed back."""
    _, net = crawl(spark, base_dir, max_followers)
    return net.friends.select("seed_id", "friend_id")


def friend_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Friends with the hop-1 profile fields and the expansion flag."""
    _, net = crawl(spark, base_dir)
    return net.friends


def following_ids(spark: SparkSession, base_dir: str, fanout: int = DEFAULT_FANOUT) -> DataFrame:
    """(src_id, dst_id, rank): first ``fanout`` followees of every account."""
    t = CrawlTables(spark, base_dir)
    return graph.following_ids(t.edges, fanout)


def second_hop(spark: SparkSession, base_dir: str, fanout: int = DEFAULT_FANOUT) -> DataFrame:
    """(seed_id, src_id, dst_id) second-hop edges of every accepted seed."""
    _, net = crawl(spark, base_dir, fanout=fanout)
    return net.hop2


def ego_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """(seed_id, src_id, dst_id, hop): both hops as one duplicate-free set."""
    _, net = crawl(spark, base_dir)
    return net.edge_set


def ego_adjacency(spark: SparkSession, base_dir: str) -> DataFrame:
    """(seed_id, key_id, follows): adjacency keys with their sorted followee sets."""
    _, net = crawl(spark, base_dir)
    return net.adjacency


def user_universe(spark: SparkSession, base_dir: str) -> DataFrame:
    """(seed_id, user_id): every account the crawl discovers per seed."""
    _, net = crawl(spark, base_dir)
    return net.universe


def crawl_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """(seed_id, n_friends, n_universe) per accepted seed."""
    _, net = crawl(spark, base_dir)
    return net.counts


def ego_timelines(spark: SparkSession, base_dir: str,
                  limit: int = timelines.CRAWL_TIMELINE_LIMIT) -> DataFrame:
    """(seed_id, user_id, status_id): newest posts of each readable universe member."""
    t, net = crawl(spark, base_dir)
    return timelines.universe_timelines(net.universe, t.posts, t.crawl_profiles, limit)


def following_reach(spark: SparkSession, base_dir: str, depth: int = 3) -> DataFrame:
    """(seed_id, user_id, distance): accounts within ``depth`` follow steps.

    The clean edge list is written once to a fresh folder of the shared
    work folder (the accepted seeds are stored already), so every level joins the stored pairs
    instead of re-aggregating the raw edge rows. Each breadth-first level is
    written there as well and read back, so the plan stays flat, each level is
    computed once, and a lost executor recomputes one level only.
    """
    t, net = crawl(spark, base_dir)
    run_dir = fresh_dir(spark, "following_reach")
    levels = iter(range(1_000_000))

    def store(df: DataFrame, name: str) -> DataFrame:
        path = f"{run_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    edges = store(t.edges.select("src_id", "dst_id"), "edges")
    return graph.reachable(net.seeds, edges, depth,
                           cut_lineage=lambda df: store(df, f"level={next(levels)}"))


def two_hop_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """(seed_id, direct, reach): exact followee count, estimated two-step reach."""
    t, net = crawl(spark, base_dir)
    return graph.two_hop_reach(net.seeds, t.graph)


def timelines_job(spark: SparkSession, base_dir: str,
                  limit: int = timelines.CRAWL_TIMELINE_LIMIT) -> DataFrame:
    """(user_id, status_id, rank): newest ``limit`` posts of every readable author."""
    t = CrawlTables(spark, base_dir)
    return timelines.timelines(t.posts, t.profiles, limit)

