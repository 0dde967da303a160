"""Structured Streaming ingest of raw fetch files, restartable without loss or duplicates.

Every job reads a folder of raw Parquet files as a stream (new files are new
fetches), checkpoints its progress, and writes each micro-batch with
``foreachBatch`` into its own folder of the target table, named after the
checkpoint and the epoch. It is replaced if the epoch is replayed after a
failure, and several streams can write to one table. Readers
fold the batches to the newest row per key, so a fetch that arrives late,
even months after the post was created, is merged like any other: no
watermark ever drops it.

* ``start_post_ingest``: the newest fetch per post (de-duplicated per batch,
  folded across batches on read).
* ``start_edge_ingest``: the smallest list position per followed pair, in each
  batch and again on read. The stream keeps no state.
* ``start_profile_ingest``: the newest snapshot per account, likewise, so an
  older snapshot arriving after a newer one never replaces it.
* ``start_keyword_harvest``: matches each batch of posts against the keyword
  table and appends search records, with the fetch they came from.

Each ``start_*`` returns the running ``StreamingQuery``; with
``available_now=True`` it stops by itself once the files present at start
are processed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from follownet import schemas
from follownet.operators import search
from follownet.plans.incremental import post_rows, profile_rows
from follownet.sinks.paths import committed_folders, exists
from follownet.sources.clean import current_posts, edge_list, newest_per_key


def _source(spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _start(stream: DataFrame, write_batch, checkpoint_dir: str, output_mode: str,
           available_now: bool, name: str | None) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(write_batch).outputMode(output_mode)
              .option("checkpointLocation", checkpoint_dir))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _batch_path(table_dir: str, checkpoint_dir: str, epoch_id: int) -> str:
    """Folder of one micro-batch: epochs count from 0 in every checkpoint, so its path is part of the name."""
    stream = hashlib.sha256(checkpoint_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{table_dir.rstrip('/')}/batch=s{stream}-{epoch_id}"


def start_post_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      name: str | None = None) -> StreamingQuery:
    """Stream raw post fetches into a post table keyed by status_id."""
    def write_batch(df: DataFrame, epoch_id: int) -> None:
        (newest_per_key(post_rows(df), "status_id", "fetched_at")
         .write.mode("overwrite").parquet(_batch_path(table_dir, checkpoint_dir, epoch_id)))

    stream = _source(spark, source_dir, schemas.POSTS, max_files_per_trigger)
    return _start(stream, write_batch, checkpoint_dir, "append", available_now, name)


def read_post_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """(status_id, user_id, text, retweet_count, created_at, fetched_at), newest per post."""
    df = spark.read.parquet(table_dir).drop("batch")
    return newest_per_key(df, "status_id", "fetched_at").select(
        "status_id", "user_id", "text", "retweet_count", "created_at", "fetched_at")


def start_edge_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      name: str | None = None) -> StreamingQuery:
    """Stream raw followee-list rows into an edge table with first positions.

    Each batch stores every pair once; ``read_edge_table`` takes the smallest
    position over all batches, so a late row can still lower it.
    """
    def write_batch(df: DataFrame, epoch_id: int) -> None:
        edge_list(df).select("src_id", "dst_id", "list_pos").write.mode("overwrite").parquet(_batch_path(table_dir, checkpoint_dir, epoch_id))

    stream = _source(spark, source_dir, schemas.FOLLOW_EDGES, max_files_per_trigger)
    return _start(stream, write_batch, checkpoint_dir, "append", available_now, name)


def read_edge_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """(src_id, dst_id, list_pos), one row per followed pair."""
    return (spark.read.parquet(table_dir).groupBy("src_id", "dst_id")
            .agg(F.min("list_pos").alias("list_pos")))


def start_profile_ingest(spark: SparkSession, source_dir: str, table_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Stream raw profile snapshots into the current profile per account.

    Each micro-batch stores the newest snapshot per account that it saw;
    ``read_profile_table`` takes the newest over all batches.
    """
    def write_batch(df: DataFrame, epoch_id: int) -> None:
        (newest_per_key(profile_rows(df), "user_id", "fetched_at")
         .write.mode("overwrite").parquet(_batch_path(table_dir, checkpoint_dir, epoch_id)))

    stream = _source(spark, source_dir, schemas.ACCOUNTS, max_files_per_trigger)
    return _start(stream, write_batch, checkpoint_dir, "append", available_now, name)


def read_profile_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """(user_id, screen_name, followers_count, is_protected, latest_status_text, fetched_at)."""
    df = spark.read.parquet(table_dir).drop("batch")
    return newest_per_key(df, "user_id", "fetched_at").select(
        "user_id", "screen_name", "followers_count", "is_protected", "latest_status_text", "fetched_at")


def start_keyword_harvest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                          terms: DataFrame, profiles: DataFrame,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          name: str | None = None) -> StreamingQuery:
    """Match arriving posts against every keyword and append search records.

    ``terms`` (keyword column) and ``profiles`` (clean profile table) are
    static while the stream runs. Every start stores what it was given, so that
    micro-batches read it instead of recomputing it, and first matches keywords
    that earlier starts did not have against the posts already ingested; without
    such keywords those posts are not read again. Each
    batch writes its matched posts, each once with all its keywords and the fetch
    time it came from, and the (status_id, fetched_at) of every fetch it saw;
    ``read_harvest`` keeps a record only if it comes from the newest fetch of its
    post, so a refetched post is reported once, with its latest retweet count, and
    never twice.
    """
    started = [int(n) for n in committed_folders(spark, f"{out_dir}/terms", "start=")]
    this = max(started, default=-1) + 1
    profiles_path, terms_path = f"{out_dir}/profiles/start={this}", f"{out_dir}/terms/start={this}"
    profiles.select("user_id", "screen_name", "is_protected").write.mode("overwrite").parquet(profiles_path)
    prof = spark.read.parquet(profiles_path)

    def records_of(keywords: DataFrame, posts: DataFrame) -> DataFrame:
        matches = (search.search_statuses(keywords, posts, prof).groupBy("status_id", "user_id")
                   .agg(F.collect_list("keyword").alias("keyword")))
        records = search.search_records(matches, posts, prof).withColumnRenamed("keyword", "keywords")
        return records.join(posts.select("status_id", "fetched_at"), "status_id")

    if started and exists(spark, f"{out_dir}/fetches"):
        before = spark.read.parquet(f"{out_dir}/terms/start={this - 1}")
        added = (search.keyword_terms(terms.select("keyword").join(before, "keyword", "left_anti"))
                 .where("n_tokens > 0"))
        if not added.isEmpty():
            seen = spark.read.parquet(f"{out_dir}/fetches").select("status_id", "fetched_at").distinct()
            earlier = (spark.read.schema(schemas.POSTS).option("recursiveFileLookup", "true").parquet(source_dir)
                       .join(seen, ["status_id", "fetched_at"], "left_semi"))
            (records_of(added, current_posts(earlier)).write.mode("overwrite")
             .parquet(_batch_path(f"{out_dir}/records", terms_path, this)))
    terms.select("keyword").distinct().write.mode("overwrite").parquet(terms_path)
    kw = search.keyword_terms(spark.read.parquet(terms_path))

    def write_batch(df: DataFrame, epoch_id: int) -> None:
        posts = current_posts(df).select("status_id", "user_id", "text", "source", "retweet_count", "mention_count",
                                         "fetched_at").persist()
        posts.select("status_id", "fetched_at").write.mode("overwrite").parquet(
            _batch_path(f"{out_dir}/fetches", checkpoint_dir, epoch_id))
        records_of(kw, posts).write.mode("overwrite").parquet(
            _batch_path(f"{out_dir}/records", checkpoint_dir, epoch_id))
        posts.unpersist()

    stream = _source(spark, source_dir, schemas.POSTS, max_files_per_trigger)
    return _start(stream, write_batch, checkpoint_dir, "append", available_now, name)


def read_harvest(spark: SparkSession, out_dir: str) -> DataFrame:
    """Search records of every (keyword, post), taken from the post's newest fetch.

    Posts get a row for each keyword only after the last shuffle, so a text is moved
    once, however many keywords it matches.
    """
    newest = (spark.read.parquet(f"{out_dir}/fetches").groupBy("status_id")
              .agg(F.max("fetched_at").alias("_newest")))
    fields = [c for c in search_record_columns() if c not in ("keyword", "status_id")]
    posts = (spark.read.parquet(f"{out_dir}/records").join(newest, "status_id").where("fetched_at = _newest")
             .groupBy("status_id").agg(F.flatten(F.collect_list("keywords")).alias("keywords"),
                                       F.first(F.struct(*fields)).alias("record")))
    return (posts.select("status_id", F.explode(F.array_distinct("keywords")).alias("keyword"), "record.*")
            .select(*search_record_columns()))


def search_record_columns() -> list[str]:
    return ["keyword", "status_id", "screen_name", "text", "retweet_count", "source",
            "mention_count"]
