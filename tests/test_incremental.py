"""Incremental upserts behind a high-water mark."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from podlens.operators import tables
from podlens.operators.core import broadcast_few

T0 = dt.datetime(2024, 1, 1)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_versioned_tables_write_next_and_read_latest(spark, tmp_path):
    root = str(tmp_path / "table")
    assert tables.read_latest(spark, root) is None
    tables.write_next(spark.createDataFrame([(1,)], "x int"), root)
    tables.write_next(spark.createDataFrame([(2,)], "x int"), root)
    assert tables.versions(spark, root) == [1, 2]
    assert [r.x for r in tables.read_latest(spark, root).collect()] == [2]


def test_few_ids_reach_every_task_whatever_their_size_in_files(spark, monkeypatch):
    ids = tables.store(spark.range(10).select(F.col("id").cast("string").alias("user_id")), "ids")
    rows = tables.store(spark.range(100).select(F.col("id").cast("string").alias("user_id")), "rows")
    monkeypatch.setattr("podlens.operators.core.FEW_IDS", 9)
    assert broadcast_few(ids) is ids
    monkeypatch.undo()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = rows.join(broadcast_few(ids), "user_id", "left_anti")._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan
