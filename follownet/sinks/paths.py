"""Existence checks on the job folders, through the cluster's file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists (any Hadoop-supported file system)."""
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job has written itself."""
    fs, jpath = _fs_path(spark, path)
    fs.delete(jpath, True)


def committed_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names after ``prefix`` of sub-folders ``<path>/<prefix><name>`` holding a _SUCCESS marker.

    A folder without the marker is a write that did not finish; it is not
    listed, so callers redo it.
    """
    if not exists(spark, path):
        return []
    fs, jpath = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if name.startswith(prefix) and fs.exists(marker):
            names.append(name[len(prefix):])
    return names
