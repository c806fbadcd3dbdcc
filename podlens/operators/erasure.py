"""Erase users from stored tables.

Each table gets a new version without the users' rows, or with the columns
that identify them emptied.  Readers see the old version until the new one is
complete.  A table that holds none of the users is left as it is, so a second
run changes nothing.  Old versions go with the store's own expiry.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podlens.operators import tables
from podlens.operators.core import broadcast_few


@dataclass(frozen=True)
class ErasedTable:
    """A versioned table: where it is, which columns name a row's user, and what to empty.

    Without ``emptied`` the rows are deleted.
    """

    name: str
    root: str
    users: Sequence[str | Column] = ("user_id",)
    emptied: Sequence[str] = ()


REPORT = "table_name string, rows_before bigint, rows_deleted bigint, rows_anonymized bigint, rows_after bigint"


def _marked(rows: DataFrame, users: Sequence[str | Column], requested: DataFrame) -> DataFrame:
    """Rows with ``__erase``: whether one of the columns names a user of ``requested``, which has each once."""
    found = F.lit(False)
    for i, user in enumerate(users):
        ids = requested.select(F.col("user_id").alias(f"__user_{i}"))
        rows = rows.join(ids, (F.col(user) if isinstance(user, str) else user) == F.col(f"__user_{i}"), "left")
        found = found | F.col(f"__user_{i}").isNotNull()
    return rows.withColumn("__erase", found)


def erase_users(stored: Sequence[ErasedTable], requested: DataFrame) -> DataFrame:
    """Erase the users in ``requested`` (``user_id``) and report what was done to each table.

    Ids match exactly.  Rows without a user stay.
    """
    spark, report = requested.sparkSession, []
    requested = broadcast_few(tables.store(requested.select("user_id").distinct(), "erasure_requests"))
    for table in stored:
        rows = tables.read_latest(spark, table.root)
        before, marked = rows.count(), _marked(rows, table.users, requested)
        hits = marked.where("__erase").count()
        if hits and table.emptied:
            kept = [F.when(~F.col("__erase"), F.col(c)).alias(c) if c in table.emptied else F.col(c) for c in rows.columns]
            tables.write_next(marked.select(*kept), table.root)
        elif hits:
            tables.write_next(marked.where("not __erase").select(rows.columns), table.root)
        after = tables.read_latest(spark, table.root).count()
        report.append((table.name, before, 0 if table.emptied else hits, hits if table.emptied else 0, after))
    return spark.createDataFrame(report, REPORT)
