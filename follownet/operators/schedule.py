"""Plan which accounts to look up next, within the service's request limits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.operators.ranking import ranked_within

#: Accounts that one lookup request may name, and requests that one quota window allows.
IDS_PER_REQUEST = 100
REQUESTS_PER_WINDOW = 60


def crawl_plan(accounts: DataFrame, follow_edges: DataFrame, posts: DataFrame, ids_per_request: int = IDS_PER_REQUEST,
               requests_per_window: int = REQUESTS_PER_WINDOW) -> DataFrame:
    """(user_id, position, request_no, window_no, fetched_at, newest_post_id) for every account known from any table.

    Accounts never fetched come first, then those fetched longest ago; of equals, the
    one with more followers, then the smaller id. ``posts`` is the clean post table.

    What the tables say of an account is summed in one aggregation, partly before the
    shuffle, so popular and prolific accounts are no hot keys. Positions are counted
    over ranges of the order, never in a single task.
    """
    def known(df: DataFrame, user_id: str, fetched_at: str = "NULL", follower: str = "0", post: str = "NULL") -> DataFrame:
        return df.selectExpr(f"{user_id} AS user_id", f"CAST({fetched_at} AS timestamp) AS fetched_at",
                             f"CAST({follower} AS bigint) AS follower", f"CAST({post} AS bigint) AS post")

    pairs = follow_edges.select("src_id", "dst_id").distinct()
    needs = (known(accounts, "user_id", fetched_at="fetched_at")
             .union(known(pairs, "dst_id", follower="coalesce(src_id <> dst_id, false)"))
             .union(known(follow_edges, "src_id")).union(known(posts, "user_id", post="status_id"))
             .where("user_id IS NOT NULL").groupBy("user_id")
             .agg(F.max("fetched_at").alias("fetched_at"), F.sum("follower").alias("followers"),
                  F.max("post").alias("newest_post_id")))
    order = [F.col("fetched_at").asc_nulls_first(), F.col("followers").desc(), F.col("user_id")]
    placed = ranked_within(needs.withColumn("plan", F.lit(0)), "plan", order, "position", rank_type="bigint")
    request = F.expr(f"(position - 1) div {ids_per_request}")
    return placed.select("user_id", "position", (request + 1).alias("request_no"),
                         (F.floor(request / requests_per_window) + 1).alias("window_no"), "fetched_at", "newest_post_id")


def lookup_requests(plan: DataFrame) -> DataFrame:
    """(window_no, request_no, keys): each request with its ids in order, joined by commas."""
    ids = F.transform(F.array_sort(F.collect_list(F.struct("position", "user_id"))), lambda a: a["user_id"].cast("string"))
    return plan.groupBy("window_no", "request_no").agg(F.array_join(ids, ",").alias("keys"))
