"""Lookup and profile-search jobs, labels and serialised records.

These are the table forms of the single-account tools: resolve comma-
separated id or name lists to profiles, search profiles by substring, list
the profiles an account follows, fetch a timeline, and print accounts and
posts as labels or payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.functions.payloads import lookup_label, post_label, search_label, status_payload
from follownet.functions.payloads import user_payload
from follownet.operators import integrity, records, seeds, timelines, users
from follownet.session import ensure_group_limit, fresh_dir
from follownet.sinks.tables import write_split
from follownet.sources import CrawlTables


def _report_malformed_ids(keys: DataFrame, out_dir: str) -> None:
    """Write the id tokens that are no ids, with their batch, to ``out_dir/quarantine``."""
    (keys.where((F.col("kind") == users.KIND_IDS) & F.col("key_id").isNull())
     .select("batch_id", "token").write.mode("overwrite").parquet(f"{out_dir}/quarantine"))


def explode_keys(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """(batch_id, token, key_id): one row per distinct key token of each batch.

    Malformed id tokens are also written to ``out_dir/quarantine``.
    """
    t = CrawlTables(spark, base_dir)
    keys = users.explode_keys(t.lookup_batches)
    _report_malformed_ids(keys, out_dir or fresh_dir(spark, "explode_keys"))
    return keys.select("batch_id", "token", "key_id")


def validate_lookup_batches(spark: SparkSession, base_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """(batch_id, kind, token, valid); malformed id tokens go to a quarantine table.

    Writes ``out_dir/accepted`` and ``out_dir/quarantine`` and returns all
    tokens, read back from the two tables.
    """
    t = CrawlTables(spark, base_dir)
    out = out_dir or fresh_dir(spark, "validate_lookup_batches")
    checked = users.validate_keys(users.explode_keys(t.lookup_batches)).select(
        "batch_id", "kind", "token", "valid")
    write_split(checked, F.col("valid"), f"{out}/accepted", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/accepted").unionByName(spark.read.parquet(f"{out}/quarantine"))


def lookup_users_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles of the well-formed ids of each id batch."""
    t = CrawlTables(spark, base_dir)
    return (users.lookup_by_id(users.explode_keys(t.lookup_batches), t.profiles)
            .select("batch_id", "user_id", "screen_name", "followers_count", "is_protected",
                    "latest_status_text"))


def lookup_users_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles whose current name matches a name of each name batch, any case."""
    t = CrawlTables(spark, base_dir)
    return (users.lookup_by_name(users.explode_keys(t.lookup_batches), t.profiles)
            .select("batch_id", "user_id", "screen_name", "followers_count"))


def lookup_users_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """(batch_id, user_id, label) for every found key of every batch.

    Malformed id tokens are written with their batch_id to
    ``out_dir/quarantine``; they are skipped, not fatal.
    """
    t = CrawlTables(spark, base_dir)
    out = out_dir or fresh_dir(spark, "lookup_users_job")
    keys = users.explode_keys(t.lookup_batches)
    _report_malformed_ids(keys, out)
    found = (users.lookup_by_id(keys, t.profiles).select("batch_id", "user_id", "screen_name",
                                                         "is_protected")
             .unionByName(users.lookup_by_name(keys, t.profiles)
                          .select("batch_id", "user_id", "screen_name", "is_protected")))
    return found.select("batch_id", "user_id",
                        lookup_label(F.col("user_id"), F.col("screen_name"),
                                     F.col("is_protected")).alias("label"))


def search_users(spark: SparkSession, base_dir: str,
                 limit: int = users.DEFAULT_USER_SEARCH_LIMIT) -> DataFrame:
    """(query, user_id, rank): most-followed profiles matching each query."""
    t = CrawlTables(spark, base_dir)
    return users.search_users(t.user_queries, t.profiles, limit)


def search_users_job(spark: SparkSession, base_dir: str,
                     limit: int = users.DEFAULT_USER_SEARCH_LIMIT) -> DataFrame:
    """(query, user_id, rank, label): search hits labelled with handle and status."""
    t = CrawlTables(spark, base_dir)
    hits = users.search_users(t.user_queries, t.profiles, limit)
    prof = t.profiles.select("user_id", "screen_name", "latest_status_text", "has_status")
    return (hits.join(prof, "user_id")
            .select("query", "user_id", "rank",
                    search_label(F.col("screen_name"), F.col("latest_status_text"),
                                 F.col("has_status")).alias("label")))


def followee_profiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """(requester_id, user_id, payload): profiles each requested account follows.

    Requests match current names ignoring case, with no status test; every
    followee with a current profile is listed, whatever its follower count.
    """
    t = CrawlTables(spark, base_dir)
    requesters = (seeds.match_names(seeds.name_requests(t.seed_requests), t.profiles)
                  .where(F.col("user_id").isNotNull())
                  .select(F.col("user_id").alias("requester_id")).distinct())
    followees = (t.graph.from_accounts(requesters, "requester_id")
                 .select(F.col("src_id").alias("requester_id"), F.col("dst_id").alias("user_id")))
    prof = t.profiles.select("user_id", "screen_name")
    return (followees.join(prof, "user_id")
            .select("requester_id", "user_id",
                    user_payload(F.col("user_id"), F.col("screen_name")).alias("payload")))


def user_timeline_job(spark: SparkSession, base_dir: str,
                      limit: int = timelines.STANDALONE_TIMELINE_LIMIT) -> DataFrame:
    """(user_id, status_id, label, payload): newest posts of each requested account.

    Protected accounts yield nothing. The per-account limit is pushed below
    the shuffle (see ``ensure_group_limit``).
    """
    ensure_group_limit(spark, limit)
    t = CrawlTables(spark, base_dir)
    requested = (seeds.match_names(seeds.name_requests(t.seed_requests), t.profiles)
                 .where(F.col("user_id").isNotNull()).select("user_id").distinct())
    ranked = timelines.timelines(t.posts, t.profiles, limit, authors=requested)
    names = t.profiles.select("user_id", "screen_name")
    text = t.current_posts_of(ranked).select("status_id", "text")
    return (ranked.join(text, "status_id").join(names, "user_id")
            .select("user_id", "status_id",
                    post_label(F.col("screen_name"), F.col("text")).alias("label"),
                    status_payload(F.col("status_id"), F.col("text")).alias("payload")))


def label_users_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.label_users_lookup(CrawlTables(spark, base_dir).profiles)


def label_users_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.label_users_search(CrawlTables(spark, base_dir).profiles)


def label_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    t = CrawlTables(spark, base_dir)
    return records.label_statuses(t.posts, t.stored_profiles)


def status_records_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.status_records_json(CrawlTables(spark, base_dir).posts)


def status_records_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.status_records_text(CrawlTables(spark, base_dir).posts)


def user_records_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.user_records_json(CrawlTables(spark, base_dir).profiles)


def user_records_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.user_records_text(CrawlTables(spark, base_dir).profiles)


def reference_integrity_check(spark: SparkSession, base_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """(kind, row_key, other_id, missing_id) of references to unknown accounts.

    Edges and posts are written apart: ``out_dir/edges`` and ``out_dir/posts``
    hold the rows whose references resolve, ``out_dir/bad_edges`` and
    ``out_dir/bad_posts`` the full other rows, and ``out_dir/quarantine`` the
    report, which is also returned. Rows are told apart by the stored missing
    ids, normally far fewer than the known accounts.
    """
    t = CrawlTables(spark, base_dir)
    out = out_dir or fresh_dir(spark, "reference_integrity_check")
    report = integrity.dangling_references(t.follow_edges, t.raw_posts, t.accounts)
    report.write.mode("overwrite").parquet(f"{out}/quarantine")
    stored = spark.read.parquet(f"{out}/quarantine")
    missing = stored.select(F.col("missing_id").alias("_missing")).distinct()
    missing.write.mode("overwrite").parquet(f"{out}/missing_ids")
    missing = spark.read.parquet(f"{out}/missing_ids")
    for rows, ids, name in ((t.follow_edges, ("src_id", "dst_id"), "edges"),
                            (t.raw_posts, ("author.id",), "posts")):
        clean, bad = rows, None
        for c in ids:
            dangling = clean.join(missing, F.col(c) == F.col("_missing"), "left_semi")
            bad = dangling if bad is None else bad.unionByName(dangling)
            clean = clean.join(missing, F.col(c) == F.col("_missing"), "left_anti")
        clean.write.mode("overwrite").parquet(f"{out}/{name}")
        bad.write.mode("overwrite").parquet(f"{out}/bad_{name}")
    return stored
