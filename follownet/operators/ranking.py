"""Row numbers within a key that stay balanced when one key holds most rows.

``row_number().over(Window.partitionBy(key).orderBy(...))`` sorts every row
of a key in one task. With a per-key limit Spark cuts each task's share first,
but an unlimited rank (a backfill that numbers every match of a keyword, the
full followee list of an account) would put a hot key, possibly a third of
all rows, on one executor.

``ranked_within`` computes the same numbers without that hot task:

1. range-partition the rows on (key, order columns): a key with many rows is
   spread over several contiguous slices, each of bounded size. The slices
   are checkpointed to the shared checkpoint folder, so both branches below
   read the same rows with the same slice ids, and the lineage is cut;
2. number the rows of each (slice, key) locally;
3. count the rows per (slice, key), a table of at most slices x keys rows,
   and sum the counts of the earlier slices of the same key to an offset;
4. the row number is the offset plus the local number.

The order columns must make rows of a key unique (a tie-free order), as
``status_id`` does for a keyword's matches and (list_pos, dst_id) for an
account's followees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from follownet.session import work_dir


def ranked_within(df: DataFrame, key: str, order: list[Column], name: str = "rank",
                  num_partitions: int | None = None, rank_type: str = "int") -> DataFrame:
    """``df`` with ``name``: the 1-based position of each row within its key."""
    spark = df.sparkSession
    work_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = (df.repartitionByRange(n, F.col(key), *order)
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint())
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_slice", key).orderBy(*order)))
    counts = sliced.groupBy("_slice", key).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_slice", key,
        F.coalesce(F.sum("_n").over(Window.partitionBy(key).orderBy("_slice")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (local.join(offsets, ["_slice", key])
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast(rank_type))
            .drop("_slice", "_local", "_offset"))
