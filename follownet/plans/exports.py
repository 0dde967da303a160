"""The full crawl job and its file exports.

``run_ego_crawl`` is the end-to-end crawl for every requested seed: it
resolves the requests (recording each one's state), builds the two-hop
network, collects members' posts and writes friend pairs, adjacency blocks
and post records as text. The crawl's pieces are stored once as Parquet in
the run folder and every export is derived from the stored copies, so the
joins run once however many files are written, and a lost executor
recomputes from stored inputs rather than from the raw tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.operators import seeds, timelines
from follownet.operators.filters import DEFAULT_MAX_FOLLOWERS
from follownet.operators.graph import DEFAULT_FANOUT, EgoNetwork
from follownet.plans.network import stored_seeds
from follownet.session import fresh_dir
from follownet.sinks import text as text_sink
from follownet.sources import CrawlTables


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass
class CrawlRun:
    """Stored outputs of one crawl run."""

    out_dir: str
    states: DataFrame       # (request, seed_id, state)
    summary: DataFrame      # universe membership with post counts
    friends_dir: str        # seed_id,friend_id lines
    adjacency_dir: str      # key:/follows: blocks
    statuses_dir: str       # user_id,Status{...} lines


def run_ego_crawl(tables: CrawlTables, out_dir: str, max_followers: int = DEFAULT_MAX_FOLLOWERS,
                  fanout: int = DEFAULT_FANOUT, limit: int = timelines.CRAWL_TIMELINE_LIMIT,
                  mode: str = "append") -> CrawlRun:
    """Crawl every requested seed and write the three text exports under ``out_dir``."""
    t = tables
    states = _store(seeds.resolve_seeds(t.seed_requests, t.crawl_profiles), f"{out_dir}/seed_states")
    accepted = states.where(F.col("state") == seeds.STATE_OK).select("seed_id").distinct()
    net = EgoNetwork(accepted, t.crawl_profiles, t.graph, max_followers, fanout).materialized(
        lambda df, name: _store(df, f"{out_dir}/{name}"))
    universe = _store(net.universe, f"{out_dir}/universe")
    posts = _store(timelines.timelines(t.posts, t.crawl_profiles, limit, authors=universe),
                   f"{out_dir}/posts")

    friends_dir = f"{out_dir}/friends_txt"
    text_sink.write_friend_pairs(net.friends, friends_dir, mode)
    adjacency_dir = f"{out_dir}/adjacency_txt"
    blocks = _store(text_sink.adjacency_blocks(net.adjacency, t.crawl_profiles),
                    f"{out_dir}/adjacency_blocks")
    text_sink.write_blocks(blocks, adjacency_dir, mode)
    statuses_dir = f"{out_dir}/statuses_txt"
    status_lines = _store(status_lines_of(posts, t.current_posts_of(posts, f"{out_dir}/fetches")),
                          f"{out_dir}/status_lines")
    text_sink.write_status_records(status_lines, statuses_dir, mode)

    n_posts = posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    summary = _store(
        net.membership.join(n_posts, "user_id", "left")
        .select("seed_id", "user_id", "is_seed", "in_hop1", "is_friend", "in_hop2",
                F.coalesce("_n", F.lit(0)).cast("int").alias("n_posts")),
        f"{out_dir}/summary")
    return CrawlRun(out_dir, states, summary, friends_dir, adjacency_dir, statuses_dir)


def status_lines_of(collected: DataFrame, posts: DataFrame) -> DataFrame:
    """(user_id, status_id, line) of the collected posts."""
    return text_sink.status_record_lines(
        collected.select("user_id", "status_id").join(posts.select("status_id", "text"), "status_id"))


def ego_network_crawl(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Crawl all requested seeds, write the exports, return the membership summary.

    Columns: seed_id, user_id, is_seed, in_hop1, is_friend, in_hop2, n_posts.
    """
    t = CrawlTables(spark, base_dir)
    run = run_ego_crawl(t, out_dir or fresh_dir(spark, "ego_network_crawl"))
    return run.summary


def write_friend_pairs(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       max_followers: int = DEFAULT_MAX_FOLLOWERS) -> DataFrame:
    """(line): every seed's friend pairs as written, read back."""
    t = CrawlTables(spark, base_dir)
    out = out_dir or fresh_dir(spark, "write_friend_pairs")
    accepted = stored_seeds(t)
    net = EgoNetwork(accepted, t.crawl_profiles, t.graph, max_followers)
    text_sink.write_friend_pairs(net.friends, out)
    return text_sink.read_lines(spark, out)


def write_adjacency(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """(seed_id, key_id, line): the adjacency blocks written, one row per line."""
    t = CrawlTables(spark, base_dir)
    out = out_dir or fresh_dir(spark, "write_adjacency")
    accepted = stored_seeds(t)
    net = EgoNetwork(accepted, t.crawl_profiles, t.graph)
    blocks = _store(text_sink.adjacency_blocks(net.adjacency, t.crawl_profiles), f"{out}/blocks")
    text_sink.write_blocks(blocks, f"{out}/text")
    return (blocks.select("seed_id", "key_id", F.explode(F.split("block", "\n")).alias("line"))
            .distinct())


def write_status_records(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         limit: int = timelines.CRAWL_TIMELINE_LIMIT) -> DataFrame:
    """(user_id, status_id, line): collected posts as written."""
    t = CrawlTables(spark, base_dir)
    out = out_dir or fresh_dir(spark, "write_status_records")
    accepted = stored_seeds(t)
    net = EgoNetwork(accepted, t.crawl_profiles, t.graph)
    collected = _store(timelines.timelines(t.posts, t.crawl_profiles, limit, authors=net.universe),
                       f"{out}/collected")
    lines = _store(status_lines_of(collected, t.current_posts_of(collected, f"{out}/fetches")),
                   f"{out}/lines")
    text_sink.write_status_records(lines, f"{out}/text")
    return lines
