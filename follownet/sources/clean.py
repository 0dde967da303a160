"""Clean tables derived from the raw crawl tables.

* ``current_profiles``: the newest snapshot per account, status flattened.
* ``edge_list``: one row per followed pair, self-follows dropped, with the
  smallest list position and the earliest fetch time seen for the pair.
* ``current_posts``: the newest fetch per post, author flattened to its id.

The "newest row per key" steps are written as ``row_number() == 1`` over a
window. Spark turns that into a per-partition limit before the shuffle, so a
key with many copies ships one row per map task, and the window does not stop
column pruning: a job that needs two profile columns reads only those from the
scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from follownet.session import ensure_skew_safe_shuffles, fresh_dir, stored
from follownet.sources.raw import read_table


# A UTC date follows from the time itself, whatever time zone the session has.
MICROS_PER_DAY = 86_400_000_000


def newest_per_key(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    """Keep the row with the largest ``order_col`` per key (ties: any one)."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1).drop("_rn"))


def current_profiles(accounts: DataFrame) -> DataFrame:
    """Newest snapshot per ``user_id`` with the embedded status flattened.

    Columns: user_id, screen_name, name, description, location,
    followers_count, followees_count, statuses_count, is_protected,
    created_at, latest_status_id, latest_status_text, latest_status_at,
    has_status, fetched_at. ``has_status`` is true when the profile shows a
    status at all, even one with empty or null text.
    """
    latest = newest_per_key(accounts, "user_id", "fetched_at")
    return latest.select(
        "user_id", "screen_name", "name", "description", "location",
        "followers_count", "followees_count", "statuses_count", "is_protected",
        "created_at",
        F.col("status.status_id").alias("latest_status_id"),
        F.col("status.text").alias("latest_status_text"),
        F.col("status.created_at").alias("latest_status_at"),
        F.col("status").isNotNull().alias("has_status"),
        "fetched_at",
    )


# Profile fields the crawl reads: enough to resolve names, apply the
# follower threshold, the protection flag and the status test.
CRAWL_PROFILE_FIELDS = ["screen_name", "followers_count", "is_protected", "has_status"]


def crawl_profiles(accounts: DataFrame) -> DataFrame:
    """Narrow current profiles for the crawl: user_id plus ``CRAWL_PROFILE_FIELDS``.

    Built as one aggregate, the newest snapshot's fields taken with
    ``max_by`` over a fixed struct. The crawl reads profiles in many of its
    branches (seed resolution, hop 1, the status test of hop 2, timelines);
    because the aggregate's input does not change with the columns each
    branch keeps, every branch shares one shuffle of the accounts table
    instead of one per branch, and the partial aggregate before the shuffle
    collapses repeated snapshots.
    """
    snap = accounts.withColumn("has_status", F.col("status").isNotNull())
    return (snap.groupBy("user_id")
            .agg(F.max_by(F.struct(*CRAWL_PROFILE_FIELDS), "fetched_at").alias("_p"))
            .select("user_id", *[F.col(f"_p.{c}").alias(c) for c in CRAWL_PROFILE_FIELDS]))


def edge_list(follow_edges: DataFrame) -> DataFrame:
    """Distinct followed pairs with their first list position.

    Columns: src_id, dst_id, list_pos (smallest over the pair's rows),
    first_fetched_at (earliest over them). Self-follows are dropped. Grouping
    on the pair keeps the shuffle free of the popular-account skew, and the
    partial aggregate collapses repeated rows before they are shuffled.
    """
    return (follow_edges.where(F.col("src_id") != F.col("dst_id"))
            .groupBy("src_id", "dst_id")
            .agg(F.min("list_pos").alias("list_pos"),
                 F.min("fetched_at").alias("first_fetched_at")))


class FollowEdges:
    """The follow graph, restricted to the accounts a step needs before de-duplication.

    Wraps either raw followee-list rows (src_id, dst_id, list_pos,
    fetched_at; pairs may repeat and self-follows may occur) or a clean edge
    list (one row per pair, as ``edge_list`` gives). ``from_accounts`` keeps
    the pairs whose src_id is in a set of accounts, ``to_accounts`` those
    whose dst_id is. On raw rows the restriction is a semi join on the scan,
    applied before the per-pair reduction: only the rows of the accounts a
    crawl touches are shuffled, not the whole graph. This is exact because
    the reduction groups by (src_id, dst_id), so filtering on one of those
    keys commutes with it. Spark does not move the semi join below the
    reduction by itself unless it can prove the account set small while
    planning, which a derived seed set never is.
    """

    def __init__(self, rows: DataFrame, clean: bool):
        self.rows = rows
        self.clean = clean

    @classmethod
    def of(cls, edges: DataFrame | FollowEdges) -> FollowEdges:
        """``edges`` itself, or a clean edge-list DataFrame wrapped."""
        return edges if isinstance(edges, FollowEdges) else cls(edges, clean=True)

    def _reduced(self, rows: DataFrame) -> DataFrame:
        return rows if self.clean else edge_list(rows)

    def all(self) -> DataFrame:
        """Every clean edge (src_id, dst_id, list_pos, ...)."""
        return self._reduced(self.rows)

    def from_accounts(self, accounts: DataFrame, col: str) -> DataFrame:
        """Clean edges whose src_id is a value of ``accounts[col]``."""
        keys = accounts.select(F.col(col).alias("src_id"))
        return self._reduced(self._semi(keys, "src_id"))

    def to_accounts(self, accounts: DataFrame, col: str) -> DataFrame:
        """Clean edges whose dst_id is a value of ``accounts[col]``."""
        keys = accounts.select(F.col(col).alias("dst_id"))
        return self._reduced(self._semi(keys, "dst_id"))

    def _semi(self, keys: DataFrame, key: str) -> DataFrame:
        """Rows whose ``key`` is among ``keys``, columns in their original order."""
        return self.rows.join(keys, key, "left_semi").select(*self.rows.columns)


def current_posts(posts: DataFrame) -> DataFrame:
    """Newest fetch per ``status_id`` with the author flattened.

    Columns: status_id, user_id, author_name, text, source, retweet_count,
    mentions, mention_count, in_reply_to_status_id, lang, created_at,
    created_date (UTC date), fetched_at.
    """
    latest = newest_per_key(posts, "status_id", "fetched_at")
    return latest.select(
        "status_id",
        F.col("author.id").alias("user_id"),
        F.col("author.screen_name").alias("author_name"),
        "text", "source", "retweet_count", "mentions",
        F.coalesce(F.size("mentions"), F.lit(0)).cast("int").alias("mention_count"),
        "in_reply_to_status_id", "lang", "created_at",
        F.date_from_unix_date(F.floor(F.unix_micros("created_at") / MICROS_PER_DAY).cast("int"))
        .alias("created_date"),
        "fetched_at",
    )


class CrawlTables:
    """Raw and clean tables of one table folder, each built once per instance.

    Reusing the same DataFrame objects lets Spark reuse a shared exchange when
    several branches of one job read, say, the current profiles. Opening the
    tables makes the session shuffle on full grouping keys
    (``follownet.session.SKEW_SAFE_CONF``), which the jobs rely on for hot
    accounts.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        ensure_skew_safe_shuffles(spark)
        self.spark = spark
        self.base_dir = base_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def accounts(self) -> DataFrame:
        return self.raw("accounts")

    @cached_property
    def follow_edges(self) -> DataFrame:
        return self.raw("follow_edges")

    @cached_property
    def raw_posts(self) -> DataFrame:
        return self.raw("posts")

    @cached_property
    def profiles(self) -> DataFrame:
        return current_profiles(self.accounts)

    @cached_property
    def stored_profiles(self) -> DataFrame:
        """(user_id, screen_name, is_protected) of all current profiles, stored once and read back.

        A join of posts with a stored table has plain shuffles on both sides,
        which adaptive execution splits where one author wrote very many posts.
        """
        path = fresh_dir(self.spark, "profile_names")
        self.profiles.select("user_id", "screen_name", "is_protected").write.parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def crawl_profiles(self) -> DataFrame:
        """``crawl_profiles`` of all accounts, stored once: the join with a popular account's edges can then be split."""
        return stored(crawl_profiles(self.accounts), "crawl_profiles")

    @cached_property
    def edges(self) -> DataFrame:
        """The whole clean edge list, for jobs that need every pair."""
        return edge_list(self.follow_edges)

    @cached_property
    def graph(self) -> FollowEdges:
        """The raw edge rows, restricted per crawl step before they are reduced."""
        return FollowEdges(self.follow_edges, clean=False)

    @cached_property
    def posts(self) -> DataFrame:
        return current_posts(self.raw_posts)

    def current_posts_of(self, wanted: DataFrame, path: str | None = None) -> DataFrame:
        """Current posts (as ``current_posts``) of the status_ids in ``wanted``.

        The newest fetch time of each wanted post comes from the narrow
        (status_id, fetched_at) reduction of all fetches; those keys are
        written to ``path`` (default: a fresh work folder) and read back, so
        their true size lets Spark broadcast them into the raw post scan.
        Only the wanted posts' text leaves the scan; the text of the other
        posts is never shuffled.
        """
        keys = (self.posts.select("status_id", "fetched_at")
                .join(wanted.select("status_id").distinct(), "status_id", "left_semi"))
        target = path or fresh_dir(self.spark, "post_fetches")
        keys.write.mode("overwrite").parquet(target)
        stored = self.spark.read.parquet(target)
        return current_posts(self.raw_posts.join(stored, ["status_id", "fetched_at"], "left_semi"))

    @cached_property
    def seed_requests(self) -> DataFrame:
        return self.raw("seed_requests")

    @cached_property
    def lookup_batches(self) -> DataFrame:
        return self.raw("lookup_batches")

    @cached_property
    def search_terms(self) -> DataFrame:
        return self.raw("search_terms")

    @cached_property
    def search_cursors(self) -> DataFrame:
        return self.raw("search_cursors")

    @cached_property
    def user_queries(self) -> DataFrame:
        return self.raw("user_queries")
