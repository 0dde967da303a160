"""Incremental and resumable jobs: keyed upserts, batch-wise crawls.

* ``upsert_profiles`` / ``upsert_posts`` merge a batch of raw fetches into a
  stored table keyed by account or post, the newest fetch winning
  (``follownet.sinks.tables``: replaying a batch changes nothing; older rows
  never overwrite newer ones). Posts arrive in many batches and are kept in layers.
* ``merge_profile_history`` merges a batch of profile snapshots into a table of
  each account's versions over time.
* ``merge_friend_pairs`` crawls one batch of seed requests and adds its
  (seed, friend) pairs to a stored duplicate-free table.
* ``resumable_crawl`` runs the two-hop crawl over many seed batches,
  recording each finished batch, so a stopped run resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.operators import history, seeds
from follownet.operators.filters import DEFAULT_MAX_FOLLOWERS
from follownet.operators.graph import DEFAULT_FANOUT, EgoNetwork
from follownet.session import stored
from follownet.sinks.paths import committed_folders, exists
from follownet.sinks.tables import PART_COLUMN, merge_latest, merge_layer, part_number, read_latest, read_layers

PROFILE_ROW = ("user_id bigint, screen_name string, followers_count int, is_protected boolean, "
               "latest_status_text string, fetched_at timestamp")
POST_ROW = ("status_id bigint, user_id bigint, text string, retweet_count int, created_at timestamp, "
            "fetched_at timestamp")


def profile_rows(accounts: DataFrame) -> DataFrame:
    """Raw profile snapshots as profile-table rows (status flattened)."""
    return accounts.select("user_id", "screen_name", "followers_count", "is_protected",
                           F.col("status.text").alias("latest_status_text"), "fetched_at")


def post_rows(posts: DataFrame) -> DataFrame:
    """Raw post fetches as post-table rows (author flattened to its id)."""
    return posts.select("status_id", F.col("author.id").alias("user_id"), "text",
                        "retweet_count", "created_at", "fetched_at")


def upsert_profiles(batch: DataFrame, table_path: str) -> None:
    """Merge raw snapshots into the profile table; newest fetch per account wins."""
    merge_latest(profile_rows(batch), table_path, ["user_id"], "fetched_at")


def read_profiles(spark: SparkSession, table_path: str) -> DataFrame:
    return read_latest(spark, table_path, PROFILE_ROW)


def upsert_posts(batch: DataFrame, table_path: str) -> None:
    """Merge raw post fetches into the post table; newest fetch per post wins."""
    merge_layer(post_rows(batch), table_path, ["status_id"], "fetched_at")


def read_posts(spark: SparkSession, table_path: str) -> DataFrame:
    return read_layers(spark, table_path, ["status_id"], "fetched_at", POST_ROW)


HISTORY_ROW = ("user_id bigint, version int, screen_name string, is_protected boolean, has_status boolean, "
               "valid_from timestamp, valid_to timestamp, snapshots bigint")


def merge_profile_history(batch: DataFrame, table_dir: str, parts: int = 16) -> None:
    """Merge raw profile snapshots into the history of all accounts, in any order of batches.

    ``snapshots`` below ``table_dir`` keeps every snapshot once, by account and fetch
    time; a late one may split a version or join two. The versions of the parts that
    the batch has accounts in are then made anew from their snapshots and replace
    those in ``versions``. Merging a batch again changes nothing; a merge that was
    stopped has to be repeated.
    """
    spark = batch.sparkSession
    rows = history.profile_snapshots(batch)
    merge_latest(rows, f"{table_dir}/snapshots", ["user_id", "fetched_at"], "fetched_at", parts, part_by=["user_id"])
    touched = [r["p"] for r in rows.select(part_number(["user_id"], parts).alias("p")).distinct().collect()]
    merged = spark.read.parquet(f"{table_dir}/snapshots").where(F.col(PART_COLUMN).isin(touched))
    (history.profile_versions(merged).withColumn(PART_COLUMN, part_number(["user_id"], parts))
     .hint("rebalance", F.col(PART_COLUMN)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PART_COLUMN).parquet(f"{table_dir}/versions"))


def read_profile_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged history: one row per account and version."""
    return read_latest(spark, f"{table_dir}/versions", HISTORY_ROW)


def merge_friend_pairs(requests: DataFrame, profiles: DataFrame, edges: DataFrame,
                       store_dir: str, batch_name: str,
                       max_followers: int = DEFAULT_MAX_FOLLOWERS) -> None:
    """Crawl one batch of seed requests and add its new friend pairs to the store.

    Pairs already stored by earlier batches are not written again, and the
    batch's own folder is replaced on a rerun, so rerunning a batch changes
    nothing. The batch's seeds are stored first: Spark then knows how few they
    are and filters the edge rows in the scan. Pass ``profiles`` as a stored
    table if there are many batches, as each reads it anew.
    """
    spark = requests.sparkSession
    accepted = stored(seeds.accepted_seeds(requests, profiles), "seeds")
    pairs = EgoNetwork(accepted, profiles, edges, max_followers).friends.select("seed_id", "friend_id")
    earlier = [b for b in committed_folders(spark, store_dir, "batch=") if b != batch_name]
    if earlier:
        known = (spark.read.schema("seed_id bigint, friend_id bigint, batch string")
                 .parquet(store_dir).where(F.col("batch").isin(earlier)))
        pairs = pairs.join(known.select("seed_id", "friend_id"), ["seed_id", "friend_id"], "left_anti")
    pairs.write.mode("overwrite").parquet(f"{store_dir}/batch={batch_name}")


def read_friend_pairs(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored (seed_id, friend_id) table, one row per pair."""
    return (spark.read.schema("seed_id bigint, friend_id bigint, batch string").parquet(store_dir)
            .select("seed_id", "friend_id").distinct())


def _with_new_seeds(seed_ids: DataFrame, path: str, n_batches: int) -> DataFrame:
    """(seed_id, batch) of all seeds stored under ``path``, after adding the new ones in batches of their own."""
    spark = seed_ids.sparkSession
    schema = "seed_id bigint, batch int"

    def known() -> DataFrame:
        parts = [f"{path}/added={n}" for n in committed_folders(spark, path, "added=")]
        return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)

    before = known()
    first = before.agg(F.max("batch")).first()[0]
    first = 0 if first is None else first + 1
    new = (seed_ids.join(before, "seed_id", "left_anti")
           .withColumn("batch", (F.lit(first) + F.pmod(F.xxhash64("seed_id"), F.lit(n_batches))).cast("int")))
    if not new.isEmpty():
        new.write.mode("overwrite").parquet(f"{path}/added={first}")
    return known()


def resumable_crawl(accepted: DataFrame, profiles: DataFrame, edges: DataFrame, store_dir: str,
                    n_batches: int = 16, max_batches: int | None = None,
                    max_followers: int = DEFAULT_MAX_FOLLOWERS,
                    fanout: int = DEFAULT_FANOUT) -> DataFrame:
    """Crawl the universe of every accepted seed in hash batches, resumably.

    Every start compares the accepted seeds with those stored by earlier ones
    and adds the new ones as up to ``n_batches`` further batches; stored seeds
    keep their batch, whatever ``n_batches`` is now. The clean profile and edge
    tables are stored in ``store_dir`` once for each such addition, when its first
    batch is crawled: new seeds see profiles and edges that arrived since, and all
    batches of one addition the same.
    For each batch not yet finished, its universe rows are written to
    ``universe/batch=K`` and then its seeds to ``finished/batch=K``; a restart
    skips every batch with a finished record, and a batch interrupted before
    its record is redone in place. ``max_batches`` ends this run after that
    many batches. Returns the stored (seed_id, user_id) rows of all finished
    batches.
    """
    spark = accepted.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        path = f"{store_dir}/{name}"
        if not exists(spark, f"{path}/_SUCCESS"):
            df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    seed_table = _with_new_seeds(accepted.select("seed_id").distinct(), f"{store_dir}/seeds", n_batches)
    additions = [int(n) for n in committed_folders(spark, f"{store_dir}/seeds", "added=")]
    finished = {int(b) for b in committed_folders(spark, f"{store_dir}/finished", "batch=")}
    done_now = 0
    for k in sorted(r["batch"] for r in seed_table.select("batch").distinct().collect()):
        if k in finished:
            continue
        if max_batches is not None and done_now >= max_batches:
            break
        batch_seeds = seed_table.where(F.col("batch") == k).select("seed_id")
        added = max(n for n in additions if n <= k)
        prof = kept(profiles.select("user_id", "screen_name", "followers_count", "is_protected", "has_status"),
                    f"inputs/added={added}/profiles")
        edge_table = kept(edges.select("src_id", "dst_id", "list_pos"), f"inputs/added={added}/edges")
        net = EgoNetwork(batch_seeds, prof, edge_table, max_followers, fanout)
        net.universe.write.mode("overwrite").parquet(f"{store_dir}/universe/batch={k}")
        batch_seeds.write.mode("overwrite").parquet(f"{store_dir}/finished/batch={k}")
        done_now += 1
    done = sorted(int(b) for b in committed_folders(spark, f"{store_dir}/finished", "batch="))
    if not done:
        return spark.createDataFrame([], "seed_id bigint, user_id bigint")
    return (spark.read.schema("seed_id bigint, user_id bigint, batch int")
            .parquet(f"{store_dir}/universe").where(F.col("batch").isin(done))
            .select("seed_id", "user_id"))

