"""Versioned Parquet tables: each write goes to a new folder, never over the
folder being read.

A table is a root folder holding numbered versions (``v00000001`` ...).  A
version counts once Spark has written its ``_SUCCESS`` marker, so a write
that failed midway is simply ignored and the next write takes the next
number.  Readers always see the newest complete version.  File listing goes
through Hadoop's FileSystem API, so the same code works on HDFS, object
stores and local disks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from podlens.session import run_dir

PREFIX = "v"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete version numbers of the table at ``root`` (ascending)."""
    fs, hpath, jvm = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(PREFIX) and name[1:].isdigit():
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(done):
                out.append(int(name[1:]))
    return sorted(out)


def version_path(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/{PREFIX}{number:08d}"


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version, or None when the table has none yet."""
    found = versions(spark, root)
    if not found:
        return None
    return spark.read.parquet(version_path(root, found[-1]))


def write_next(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version and return its path."""
    spark = df.sparkSession
    fs, _, _ = _fs(spark, root)
    found = versions(spark, root)
    number = (found[-1] if found else 0) + 1
    path = version_path(root, number)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    while fs.exists(jvm_path):
        number += 1
        path = version_path(root, number)
        jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def store(rows: DataFrame, name: str, partition_by: Sequence[str] = (),
          cluster_by: Sequence[str] = ()) -> DataFrame:
    """Write a job's result as a table in a fresh folder of its name, and return the table.

    A partition with many rows is written by several tasks; ``cluster_by``
    sorts its files, so that readers can skip parts of them.
    """
    path = run_dir(rows.sparkSession, name)
    out = rows.hint("rebalance", *partition_by) if partition_by else rows
    if cluster_by:
        out = out.sortWithinPartitions(*partition_by, *cluster_by)
    out.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)
