"""Partition expiry: whole day partitions, idempotent, only on tables written here."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podlens.streaming.landing import expire_partitions, land_files, read_landed, write_partitioned


def test_expiry_drops_old_days_once_and_keeps_null_day(spark, tmp_path):
    rows = [(1, dt.date(2024, 3, 1)), (2, dt.date(2024, 3, 2)), (3, dt.date(2024, 3, 3)), (4, None)]
    path = str(tmp_path / "bronze")
    write_partitioned(spark.createDataFrame(rows, "id int, event_date date"), path, "event_date")
    assert expire_partitions(spark, path, "event_date", "2024-03-02") == ["2024-03-01"]
    assert expire_partitions(spark, path, "event_date", "2024-03-02") == []
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [2, 3, 4]


def test_expiry_refuses_folders_it_did_not_write(spark, tmp_path):
    path = str(tmp_path / "foreign")
    spark.createDataFrame([(1, "2024-01-01")], "id int, event_date string") \
        .write.partitionBy("event_date").parquet(path)
    with pytest.raises(PermissionError):
        expire_partitions(spark, path, "event_date", "2024-03-02")
    assert spark.read.parquet(path).count() == 1


def test_old_files_land_and_renamed_files_land_once(spark, tmp_path):
    incoming, table, log = (str(tmp_path / name) for name in ("incoming", "table", "checkpoint"))
    (tmp_path / "incoming").mkdir()
    schema = T.StructType.fromDDL("id int, event_date date")

    def offer(name, ids, age_days=0):
        pq.write_table(pa.table({"id": pa.array(ids, pa.int32()), "event_date": [dt.date(2024, 3, 1 + i % 2) for i in ids]}),
                       f"{incoming}/{name}.parquet")
        then = time.time() - age_days * 86400
        os.utime(f"{incoming}/{name}.parquet", (then, then))

    offer("old", [1, 2], age_days=30)
    offer("new", [3])
    land_files(spark, incoming, schema, table, log, partition_by=["event_date"], load=F.col("id"))
    offer("new-again", [3])
    offer("later", [4])
    land_files(spark, incoming, schema, table, log, partition_by=["event_date"], load=F.col("id"))
    assert sorted(r.id for r in read_landed(spark, table).collect()) == [1, 2, 3, 4]
    assert expire_partitions(spark, table, "event_date", "2024-03-02") == ["2024-03-01"]
    assert sorted(r.id for r in read_landed(spark, table).collect()) == [1, 3]


def test_full_rebuild_drops_days_that_are_gone(spark, tmp_path):
    path = str(tmp_path / "table")
    for day in (1, 2):
        write_partitioned(spark.createDataFrame([(day, dt.date(2024, 3, day))], "id int, event_date date"), path, "event_date")
    assert [r.id for r in spark.read.parquet(path).collect()] == [2]


def _offer(folder, name, ids):
    folder.mkdir(exist_ok=True)
    pq.write_table(pa.table({"id": pa.array(ids, pa.int32())}), str(folder / f"{name}.parquet"))


def test_two_sources_feed_one_table(spark, tmp_path):
    schema, table = T.StructType.fromDDL("id int"), str(tmp_path / "table")
    _offer(tmp_path / "east", "a", [1, 2])
    _offer(tmp_path / "west", "a", [3])
    for name in ("east", "west"):
        land_files(spark, str(tmp_path / name), schema, table, str(tmp_path / f"{name}-checkpoint"))
    assert sorted(r.id for r in read_landed(spark, table).collect()) == [1, 2, 3]


def test_equal_files_of_different_loads_all_land(spark, tmp_path):
    schema, table = T.StructType.fromDDL("id int"), str(tmp_path / "table")
    load = F.regexp_extract("_file", "(load-[0-9]+)", 1)
    for name in ("load-1-part-0", "load-1-part-1", "load-2-part-0"):
        _offer(tmp_path / "in", name, [7])
    for again in (None, "load-1-part-9", "load-3"):
        if again:
            _offer(tmp_path / "in", again, [7])
        land_files(spark, str(tmp_path / "in"), schema, table, str(tmp_path / "checkpoint"), load=load)
    assert [r.id for r in read_landed(spark, table).collect()] == [7] * 4

    land_files(spark, str(tmp_path / "in"), schema, table, str(tmp_path / "new-checkpoint"), load=load)
    assert read_landed(spark, table).count() == 4  # a lost checkpoint neither erases nor repeats rows
