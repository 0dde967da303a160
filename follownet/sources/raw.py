"""Readers for the raw crawl tables.

Each table is a Parquet dataset ``<base_dir>/<name>.parquet`` read with its
explicit schema. JSON exports of the same records can be read with
``read_json_table``; the nested ``status`` and ``author`` structs are kept, so
the clean-table builders in ``follownet.sources.clean`` accept either source.
Followee lists fetched as id arrays are turned into the same edge rows by
``followee_list_edges``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its enforced schema."""
    return spark.read.schema(schemas.RAW[name]).parquet(table_path(base_dir, name))


def read_json_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a JSON-lines export of a raw table with its enforced schema."""
    return spark.read.schema(schemas.RAW[name]).option("mode", "FAILFAST").json(path)


def followee_list_edges(lists: DataFrame) -> DataFrame:
    """Edge rows (src_id, dst_id, list_pos, fetched_at) from followee-id lists.

    ``lists`` has the ``FOLLOWEE_LISTS`` columns. Each id becomes one row
    whose ``list_pos`` is ``first_pos`` (0 when null) plus its index in the
    array, so list order survives; null or empty arrays give no rows. An id
    listed twice keeps both rows, and ``edge_list`` later keeps the first
    position. ``posexplode`` runs inside the scan stage: no shuffle, and one
    long list is split across tasks only by the file layout, never gathered.
    """
    exploded = lists.select("src_id", "first_pos", "fetched_at",
                            F.posexplode("ids").alias("_idx", "dst_id"))
    return exploded.select(
        "src_id", "dst_id",
        (F.coalesce(F.col("first_pos"), F.lit(0)) + F.col("_idx")).cast("bigint").alias("list_pos"),
        "fetched_at")


def read_followee_lists(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Read followee-id lists (JSON lines or Parquet) as raw edge rows."""
    reader = spark.read.schema(schemas.FOLLOWEE_LISTS)
    lists = reader.option("mode", "FAILFAST").json(path) if fmt == "json" else reader.parquet(path)
    return followee_list_edges(lists)
