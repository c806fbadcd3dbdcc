"""Tables kept by day, of which a load replaces only the days that it touches.

Each write puts the touched days into a new folder and then publishes a new
index: one row per day with the folder that holds it now and its row count.
Files are never changed, so readers keep what they started with, a write that
failed midway is never seen, and a day that lost all its rows simply leaves the
index.  The index has one row per day, so it is small however large the table is.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podlens.operators import tables

DAY = "day"
#: Day of rows without a time.
NO_DAY = "none"


def day_of(time: str | Column) -> Column:
    """The UTC day of a time as text, as the tables are divided."""
    return F.coalesce(F.to_date(time).cast("string"), F.lit(NO_DAY))


def _index(spark: SparkSession, root: str) -> dict[str, tuple[str, int]]:
    stored = tables.read_latest(spark, f"{root}/index")
    return {} if stored is None else {r.day: (r.folder, r.n_rows) for r in stored.collect()}


def count_rows(spark: SparkSession, root: str) -> int:
    """Rows of the whole table, without reading it."""
    return sum(n for _, n in _index(spark, root).values())


def read(spark: SparkSession, root: str, days: Iterable[str] | None = None) -> DataFrame | None:
    """The table, or only some of its days, with its ``day``; None if that holds no rows."""
    index = _index(spark, root)
    wanted = index if days is None else index.keys() & set(days)
    paths = [f"{root}/rows/write={index[day][0]}/{DAY}={day}" for day in sorted(wanted)]
    if not paths:
        return None
    rows = spark.read.option("basePath", f"{root}/rows").parquet(*paths)
    return rows.drop("write").withColumn(DAY, F.col(DAY).cast("string"))


def replace_days(rows: DataFrame, days: Iterable[str], root: str,
                 finish: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Let ``rows``, which have their ``day``, take the place of all rows that the given days hold.

    ``finish`` adds columns that follow from the row itself, and need not be
    shuffled with it.  A day may be written many times, so its files are
    compressed more than Spark does by default.
    """
    spark, name = rows.sparkSession, f"w{uuid.uuid4().hex}"
    folder = f"{root}/rows/write={name}"
    rows = rows.hint("rebalance", DAY)
    rows = rows if finish is None else finish(rows)
    rows.write.partitionBy(DAY).parquet(folder, compression="zstd")
    written = spark.read.schema(rows.schema).parquet(folder).groupBy(DAY).count().collect()
    gone = set(days)
    index = [(day, *held) for day, held in _index(spark, root).items() if day not in gone]
    index += [(r[DAY], name, r["count"]) for r in written]
    tables.write_next(spark.createDataFrame(index, f"{DAY} string, folder string, n_rows bigint").coalesce(1), f"{root}/index")


def follow(spark: SparkSession, source: str, root: str, build: Callable[[DataFrame], DataFrame]) -> list[str]:
    """Bring a table that is computed day by day from another one up to date, and return the days it computed.

    ``build`` turns rows of the source into the table's rows, with their day.
    It gets the days that were written since the last time only.  What has
    been followed is noted last, so a failed attempt is simply repeated.
    """
    now = {day: folder for day, (folder, _) in _index(spark, source).items()}
    noted = tables.read_latest(spark, f"{root}/followed")
    seen = {} if noted is None else {r.day: r.folder for r in noted.collect()}
    days = sorted(day for day in now.keys() | seen.keys() if now.get(day) != seen.get(day))
    if days:
        rows, old = read(spark, source, days), read(spark, root, days)
        if rows is not None or old is not None:
            replace_days(old.limit(0) if rows is None else build(rows), days, root)
        tables.write_next(spark.createDataFrame(list(now.items()), f"{DAY} string, folder string").coalesce(1), f"{root}/followed")
    return days
