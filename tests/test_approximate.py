"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from podlens.jobs import reports
from podlens.sources.tables import Sources


def test_approx_daily_listeners_within_five_percent_or_two(spark, sf001):
    approx = reports.approx_daily_listeners(spark, sf001)
    events = Sources(spark, sf001).listening_events.where(
        F.col("event_timestamp").isNotNull() & F.col("episode_id").isNotNull()
        & F.col("user_id").isNotNull())
    exact = events.groupBy(F.to_date("event_timestamp").alias("event_date"), "episode_id").agg(
        F.count_distinct("user_id").alias("exact"))
    joined = exact.join(approx, ["event_date", "episode_id"], "full")
    assert joined.where(F.col("exact").isNull() | F.col("approx_listeners").isNull()).count() == 0
    off = joined.where(F.abs(F.col("approx_listeners") - F.col("exact"))
                       > F.greatest(F.lit(2.0), F.col("exact") * 0.05))
    assert off.count() == 0


def test_approx_percentiles_are_group_values_with_close_ranks(spark, sf001):
    approx = {r.episode_id: (r.p50, r.p95) for r in
              reports.approx_completion_percentiles(spark, sf001).collect()}
    events = Sources(spark, sf001).listening_events.where(
        F.col("episode_id").isNotNull() & F.col("completion_percentage").isNotNull())
    groups = events.groupBy("episode_id").agg(
        F.sort_array(F.collect_list("completion_percentage")).alias("v")).collect()
    assert len(groups) == len(approx)
    for g in groups:
        values, n = g.v, len(g.v)
        for q, got in zip((0.5, 0.95), approx[g.episode_id]):
            assert got in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_sketches_of_few_listeners_are_small(spark):
    """One listener for each of many episodes: their sketches take far less than full registers."""
    from podlens.plans import reports as plans
    events = spark.range(100).selectExpr("concat('u', id) user_id", "concat('e', id) episode_id", "timestamp'2024-01-01' event_timestamp")
    counts = plans.approx_daily_listeners(events)
    assert {r.approx_listeners for r in counts.collect()} == {1}
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan
