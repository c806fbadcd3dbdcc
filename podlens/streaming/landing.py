"""Landing raw batches into bronze tables exactly once, and partition expiry.

Batches arrive as files in an incoming folder.  A file stream source with an
explicit schema picks up each file once, however old it is, and every
micro-batch is written under its own ``_batch`` partition, below the table's
own partitions (``event_date=D/_batch=S-N``).  S stands for the source, a
checkpoint, and N for its batch.  Re-running a micro-batch after a crash
therefore rewrites the same folders instead of appending twice, and several
sources can feed one table.

A producer may deliver a load again under other file names.  ``load`` says
which load a row belongs to (its load time, or a folder that the producer
names).  Of the files of one load, those whose rows have landed before are
skipped; the table's ``_loads`` ledger knows them by number of rows and a sum
of row hashes.  Different loads are never compared, so equal files of two
loads both land.  Without ``load`` each file is a load of its own.

Readers drop ``_batch`` and still prune on the day partitions above it.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podlens.session import path_exists

BATCH_COLUMN = "_batch"
FILE_COLUMN = "_file"
LOAD_COLUMN = "_load"
# The file source forgets and skips files older than this; bronze takes all.
MAX_FILE_AGE = "36500d"
LEDGER = "load string, n bigint, digest decimal(38,0), _batch string"

# Tables this process created; only their partitions may be deleted here.
_CREATED_HERE: set[str] = set()


def _files(batch: DataFrame, batch_name: str, columns: Sequence[str], ledger: str) -> DataFrame:
    """Files of a micro-batch, and whether each is ``new``: its rows aren't known as part of its load."""
    spark = batch.sparkSession
    files = batch.groupBy(FILE_COLUMN).agg(
        F.coalesce(F.max(LOAD_COLUMN), F.lit("")).alias("load"), F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("digest"))
    same = ["load", "n", "digest"]
    if not path_exists(spark, ledger):
        return files.withColumn("new", F.lit(True))
    # A load may itself have equal files: as many as are known are skipped.
    known = spark.read.schema(LEDGER).parquet(ledger).where(F.col(BATCH_COLUMN) != batch_name).groupBy(*same).agg(
        F.count(F.lit(1)).alias("known"))
    number = F.row_number().over(Window.partitionBy(*same).orderBy(FILE_COLUMN))
    return files.withColumn("number", number).join(known, same, "left").select(
        FILE_COLUMN, *same, (F.col("number") > F.coalesce("known", F.lit(0))).alias("new"))


def _source_name(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the query of this checkpoint; a checkpoint that was lost gets another."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def land_files(spark: SparkSession, incoming_dir: str, schema: T.StructType, table_path: str,
               checkpoint: str, partition_by: Sequence[str] = (),
               sort_within: Sequence[str] = (),
               derive: Callable[[DataFrame], DataFrame] | None = None,
               max_files_per_trigger: int | None = None, load: Column | None = None) -> None:
    """Append the rows of every new file of ``incoming_dir`` to the table at ``table_path`` once.

    Runs until the files present at start are processed (``availableNow``);
    a scheduler calls it per arrival window, and each call resumes from
    ``checkpoint``.  ``load`` may use the row's columns and ``_file``, the
    path of its file.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(incoming_dir).select("*", F.col("_metadata.file_path").alias(FILE_COLUMN))
    stream = stream.withColumn(LOAD_COLUMN, (F.col(FILE_COLUMN) if load is None else load).cast("string"))
    if derive is not None:
        stream = derive(stream)
    parts = [*partition_by, BATCH_COLUMN]
    ledger = f"{table_path.rstrip('/')}/_loads"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        name = f"{_source_name(batch.sparkSession, checkpoint)}-{batch_id}"
        files = _files(batch, name, schema.fieldNames(), ledger).persist()
        out = batch.join(files.where("new").select(FILE_COLUMN), FILE_COLUMN, "left_semi").drop(FILE_COLUMN, LOAD_COLUMN)
        if partition_by:
            out = out.hint("rebalance", *partition_by)
        if sort_within:
            out = out.sortWithinPartitions(*partition_by, *sort_within)
        for rows, by, path in ((out, parts, table_path), (files.drop(FILE_COLUMN, "new"), [BATCH_COLUMN], ledger)):
            (rows.withColumn(BATCH_COLUMN, F.lit(name)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path))
        files.unpersist()

    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    _CREATED_HERE.add(table_path.rstrip("/"))


def read_landed(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed table without its load bookkeeping column."""
    return spark.read.parquet(table_path).drop(BATCH_COLUMN)


def write_partitioned(df: DataFrame, path: str, day_col: str,
                      cluster_by: Sequence[str] = ()) -> None:
    """Replace the table by daily partitions, rows clustered within each day by ``cluster_by``.

    Clustering sorts each day's files so Parquet min/max statistics let
    readers skip row groups for a tenant, user or episode.
    """
    out = df.hint("rebalance", day_col)  # a large day is written by several tasks
    if cluster_by:
        out = out.sortWithinPartitions(day_col, *cluster_by)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(day_col).parquet(path))
    _CREATED_HERE.add(path.rstrip("/"))


def expire_partitions(spark: SparkSession, table_path: str, day_col: str, keep_from: str) -> list[str]:
    """Delete whole ``day_col`` partitions older than ``keep_from`` (a date text).

    Only tables written by this process are accepted.  The NULL-date
    partition belongs to no day and is kept.  Expiring twice removes nothing
    more.  Returns the removed partition values.
    """
    root = table_path.rstrip("/")
    if root not in _CREATED_HERE:
        raise PermissionError(f"{root} was not written by this process; refusing to delete")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    removed = []
    prefix = f"{day_col}="
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(prefix)):
            continue
        value = name[len(prefix):]
        if value == "__HIVE_DEFAULT_PARTITION__":
            continue
        if value < keep_from:
            fs.delete(status.getPath(), True)
            removed.append(value)
    return sorted(removed)
