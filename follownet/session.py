"""Session settings and the shared work folder.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that folder must be
shared storage (HDFS, object store); this module never invents a local one
there. Only a local-mode session without the setting gets a fresh temporary
folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Grouping and windows shuffle on all of their keys, never on a subset that a
# parent operator happens to share: deduplicating (src_id, dst_id) pairs and
# then ranking per src_id must not send one account's whole followee list to
# one task. It costs a small second exchange after the per-task limit.
SKEW_SAFE_CONF = {
    "spark.sql.requireAllClusterKeysForDistribution": "true",
}

# Settings every job here is written against: UTC timestamps, adaptive
# execution (runtime broadcast conversion, partition coalescing, skew-join
# splitting), shuffles on full keys, no web UI, and streaming state kept in
# RocksDB on local disk (the ingest streams keep one row per account or
# followed pair, which outgrows executor memory on large tables).
BASE_CONF = {
    **SKEW_SAFE_CONF,
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ansi.enabled": "true",
}


def local_session(cores: str = "*", shuffle_partitions: int = 8,
                  app_name: str = "follownet", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local-mode session with the library's settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset, a
    local-mode session gets a fresh temporary folder; any other master is an
    error, because executors on other machines could not see a local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="follownet-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the work folder for one job run."""
    return f"{work_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the work folder and read it back.

    Later steps start from the files, so a lost executor costs only its running
    tasks. Spark also knows the true size then: it broadcasts what is small, and
    splits a skewed join, which it does only for sides that are plain shuffles.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_skew_safe_shuffles(spark: SparkSession) -> None:
    """Apply ``SKEW_SAFE_CONF`` to a session built elsewhere (a cluster's own)."""
    for key, value in SKEW_SAFE_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def ensure_group_limit(spark: SparkSession, limit: int) -> None:
    """Let the optimizer push a per-key top-``limit`` below the shuffle.

    Spark plans ``row_number() <= k`` as a partial per-partition limit before
    the exchange only when k is at most
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default). A
    hot key then ships at most k rows per map task instead of all of its rows.
    """
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    current = int(spark.conf.get(key, "1000"))
    if limit > current:
        spark.conf.set(key, str(limit))
