"""The stored daily rollup, computed anew only for days whose events changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podlens.operators import day_tables
from podlens.operators.day_tables import DAY, day_of
from podlens.plans import reports as rp


def refresh_daily_rollup(spark: SparkSession, fact: str, root: str) -> list[str]:
    """Bring the daily podcast metrics below ``root`` up to date with the stored fact; returns the days computed.

    Only the fact's days that were written since the last refresh are read.  A
    day that all its events have left loses its figures.
    """
    return day_tables.follow(spark, fact, root,
                             lambda events: rp.daily_podcast_metrics(events).withColumn(DAY, day_of("metric_date")))


def read_daily_rollup(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored metrics, or None before the first events."""
    rows = day_tables.read(spark, root)
    return None if rows is None else rows.drop(DAY)
