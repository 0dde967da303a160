"""Ingest jobs: raw fetch tables in, clean keyed tables out.

* profiles: the newest snapshot per account, status flattened;
* edges: one row per followed pair with its first list position;
* posts: the newest fetch per post, author flattened, partitioned by the
  UTC date the post was created.

Each job reads the raw table with its enforced schema, writes the clean
table, and returns the clean table read back with the clean schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet import schemas
from follownet.session import fresh_dir
from follownet.sources import CrawlTables, current_posts, current_profiles, edge_list

PROFILE_COLUMNS = [f.name for f in schemas.PROFILES.fields]
EDGE_COLUMNS = [f.name for f in schemas.EDGES.fields]
POST_COLUMNS = [f.name for f in schemas.POST_TABLE.fields]


def ingest_accounts_into(accounts: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean profile table to ``out_dir`` and return it."""
    current_profiles(accounts).select(*PROFILE_COLUMNS).write.mode("overwrite").parquet(out_dir)
    return accounts.sparkSession.read.schema(schemas.PROFILES).parquet(out_dir)


def ingest_follow_edges_into(follow_edges: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean edge table and a one-row self-follow report.

    ``out_dir/edges`` holds the table; ``out_dir/self_edges`` the number of
    raw self-follow rows and of distinct self-followed accounts dropped.
    """
    spark = follow_edges.sparkSession
    edge_list(follow_edges).select(*EDGE_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/edges")
    (follow_edges.where(F.col("src_id") == F.col("dst_id"))
     .agg(F.count(F.lit(1)).alias("self_edge_rows"),
          F.count_distinct("src_id").alias("self_edge_accounts"))
     .write.mode("overwrite").parquet(f"{out_dir}/self_edges"))
    return spark.read.schema(schemas.EDGES).parquet(f"{out_dir}/edges")


def ingest_posts_into(posts: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean post table partitioned by ``created_date`` and return it.

    Rows are range-partitioned on (created_date, status_id) first, so each
    task writes a contiguous run of dates: about one file per date instead
    of one per date and task, while a date with very many posts still spans
    several tasks.
    """
    (current_posts(posts).select(*POST_COLUMNS)
     .repartitionByRange("created_date", "status_id")
     .write.mode("overwrite").partitionBy("created_date").parquet(out_dir))
    return (posts.sparkSession.read.schema(schemas.POST_TABLE).parquet(out_dir)
            .select(*POST_COLUMNS))


def ingest_accounts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    t = CrawlTables(spark, base_dir)
    return ingest_accounts_into(t.accounts, out_dir or fresh_dir(spark, "profiles"))


def ingest_follow_edges(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    t = CrawlTables(spark, base_dir)
    return ingest_follow_edges_into(t.follow_edges, out_dir or fresh_dir(spark, "edges"))


def ingest_posts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    t = CrawlTables(spark, base_dir)
    return ingest_posts_into(t.raw_posts, out_dir or fresh_dir(spark, "posts"))
