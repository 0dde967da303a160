"""Explicit schemas of the raw crawl tables and the clean tables built from them.

Raw tables are read with these schemas so that a file with a drifted type
fails at the scan instead of producing silently different results.
"""

from pyspark.sql import types as T

_STATUS = T.StructType([
    T.StructField("status_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

_AUTHOR = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
])

# Profile snapshots, one row per fetch of a profile.
ACCOUNTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("followers_count", T.IntegerType()),
    T.StructField("followees_count", T.IntegerType()),
    T.StructField("statuses_count", T.IntegerType()),
    T.StructField("is_protected", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("status", _STATUS),
    T.StructField("fetched_at", T.TimestampType()),
])

# Followee-list rows, one per listed edge and fetch.
FOLLOW_EDGES = T.StructType([
    T.StructField("src_id", T.LongType()),
    T.StructField("dst_id", T.LongType()),
    T.StructField("list_pos", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# Followee-id lists as a list endpoint returns them: one row per fetched
# page, the ids in list order, ``first_pos`` the list position of the first
# id (0 for the first page).
FOLLOWEE_LISTS = T.StructType([
    T.StructField("src_id", T.LongType()),
    T.StructField("ids", T.ArrayType(T.LongType())),
    T.StructField("first_pos", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# Post fetches, one row per fetch of a post.
POSTS = T.StructType([
    T.StructField("status_id", T.LongType()),
    T.StructField("author", _AUTHOR),
    T.StructField("text", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("retweet_count", T.IntegerType()),
    T.StructField("mentions", T.ArrayType(T.StringType())),
    T.StructField("in_reply_to_status_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
])

SEED_REQUESTS = T.StructType([
    T.StructField("screen_name", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

LOOKUP_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("keys", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

SEARCH_TERMS = T.StructType([
    T.StructField("keyword", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

SEARCH_CURSORS = T.StructType([
    T.StructField("keyword", T.StringType()),
    T.StructField("max_id", T.LongType()),
    T.StructField("saved_at", T.TimestampType()),
])

USER_QUERIES = T.StructType([
    T.StructField("query", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

RAW = {
    "accounts": ACCOUNTS,
    "follow_edges": FOLLOW_EDGES,
    "posts": POSTS,
    "seed_requests": SEED_REQUESTS,
    "lookup_batches": LOOKUP_BATCHES,
    "search_terms": SEARCH_TERMS,
    "search_cursors": SEARCH_CURSORS,
    "user_queries": USER_QUERIES,
}

# Clean profile table: the newest snapshot per account, status flattened.
PROFILES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("followers_count", T.IntegerType()),
    T.StructField("is_protected", T.BooleanType()),
    T.StructField("latest_status_text", T.StringType()),
    T.StructField("latest_status_id", T.LongType()),
    T.StructField("latest_status_at", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# Clean edge table: one row per followed pair, first list position kept.
EDGES = T.StructType([
    T.StructField("src_id", T.LongType()),
    T.StructField("dst_id", T.LongType()),
    T.StructField("list_pos", T.LongType()),
    T.StructField("first_fetched_at", T.TimestampType()),
])

# Clean post table: the newest fetch per post, author flattened to its id.
POST_TABLE = T.StructType([
    T.StructField("status_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("author_name", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("retweet_count", T.IntegerType()),
    T.StructField("mention_count", T.IntegerType()),
    T.StructField("lang", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("created_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
])
