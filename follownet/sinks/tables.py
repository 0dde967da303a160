"""Stored Parquet tables: clean/quarantine splits and keyed merges.

``merge_latest`` keeps a table with one row per key, the newest. The table is
plain Parquet that any reader can open. It is split into ``part=N`` folders by
a hash of the key, and a merge rewrites only the parts that its batch has keys in.

``merge_layer`` is for tables that take many batches, each with keys all over the
table: it stores the batches in layers and merges these with each other, so that a
row is rewritten only a few times. ``read_layers`` returns one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.sinks.paths import committed_folders, exists, remove
from follownet.sources.clean import newest_per_key

PART_COLUMN = "part"


def write_split(df: DataFrame, is_clean: Column, clean_path: str, quarantine_path: str,
                mode: str = "overwrite") -> None:
    """Write rows where ``is_clean`` holds to one table and the rest to another."""
    df.where(is_clean).write.mode(mode).parquet(clean_path)
    df.where(~is_clean).write.mode(mode).parquet(quarantine_path)


def _replace_parts(spark: SparkSession, merged_path: str, table_path: str) -> None:
    """Put the parts stored under ``merged_path`` in place of the table's own."""
    (spark.read.parquet(merged_path).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PART_COLUMN).parquet(table_path))


def part_number(columns: list[str], parts: int) -> Column:
    """The part of a merged table that a row with these key columns belongs to."""
    return F.pmod(F.xxhash64(*columns), F.lit(parts)).cast("int")


def merge_latest(batch: DataFrame, table_path: str, key: list[str], order_col: str, parts: int = 16,
                 part_by: list[str] | None = None) -> None:
    """Merge one batch into a keyed table; the row with the larger ``order_col`` wins.

    An older row never replaces a newer one, whatever order batches arrive in,
    and merging a batch again changes nothing. The merged parts are first stored
    whole beside the table, as ``<table_path>.merging``, and then replace the
    old ones. A merge that was stopped while replacing them is completed by the
    next. One merge may run at a time, and ``parts`` must stay the same for a table.
    Parts are made by ``part_by``, some columns of the key; by default by all of them.
    """
    spark = batch.sparkSession
    merging = f"{table_path.rstrip('/')}.merging"
    if exists(spark, f"{merging}/_SUCCESS"):
        _replace_parts(spark, merging, table_path)
    rows = batch.withColumn(PART_COLUMN, part_number(part_by or key, parts))
    if exists(spark, table_path):
        touched = [r[PART_COLUMN] for r in rows.select(PART_COLUMN).distinct().collect()]
        before = spark.read.schema(rows.schema).parquet(table_path)
        rows = rows.unionByName(before.where(F.col(PART_COLUMN).isin(touched)))
    (newest_per_key(rows, key, order_col).hint("rebalance", F.col(PART_COLUMN))
     .write.mode("overwrite").parquet(merging))
    _replace_parts(spark, merging, table_path)
    remove(spark, merging)


def read_latest(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """The current content of a ``merge_latest`` table with these columns: one row per key."""
    return spark.read.schema(schema).parquet(table_path).drop(PART_COLUMN)


#: So many layers are merged into one.
LAYERS_MERGED = 8


def _layers(spark: SparkSession, table_path: str) -> list[tuple[int, int]]:
    """(first, last) batch of each current layer, in order; layers merged into a larger one are left out."""
    current, end = [], -1
    found = [tuple(map(int, name.split("-"))) for name in committed_folders(spark, table_path, "layer=")]
    for first, last in sorted(found, key=lambda layer: (layer[0], -layer[1])):
        if last > end:
            current.append((first, last))
            end = last
    return current


def _layer_rows(spark: SparkSession, table_path: str, layers: list[tuple[int, int]], schema) -> DataFrame:
    paths = [f"{table_path.rstrip('/')}/layer={first}-{last}" for first, last in layers]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_layer(batch: DataFrame, table_path: str, key: list[str], order_col: str) -> None:
    """Merge one batch into a layered table; the row with the larger ``order_col`` wins.

    The batch becomes a layer with one row per key. Every ``LAYERS_MERGED``-th batch is
    merged with the layers before it into a larger one, and so are the larger ones in
    turn: after n batches a row was written about 1 + log(n) times, to that base, however
    large the table is. An older row never replaces a newer one, and merging a batch
    again changes nothing. A merge that was stopped leaves the table as it was. Layers
    that are part of a larger one stay for readers that have begun with them.
    One merge may run at a time.
    """
    spark = batch.sparkSession
    layers = _layers(spark, table_path)
    this = layers[-1][1] + 1 if layers else 0
    size = 1
    while (this + 1) % (size * LAYERS_MERGED) == 0:
        size *= LAYERS_MERGED
    first = this + 1 - size
    if size > 1:
        batch = batch.unionByName(_layer_rows(spark, table_path, [x for x in layers if x[0] >= first], batch.schema))
    newest_per_key(batch, key, order_col).write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/layer={first}-{this}")


def read_layers(spark: SparkSession, table_path: str, key: list[str], order_col: str, schema: str) -> DataFrame:
    """The current content of a ``merge_layer`` table: the newest row per key."""
    layers = _layers(spark, table_path)
    rows = _layer_rows(spark, table_path, layers, schema)
    return rows if len(layers) == 1 else newest_per_key(rows, key, order_col)
