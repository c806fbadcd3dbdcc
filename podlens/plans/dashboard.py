"""The stored dashboard metric table: each tenant's headline figures over a moving window.

A refresh needs the figures of the last 30 days now and a day ago.  Counting
them from all events each time would read a month for every refresh, so the
table keeps one row for each tenant, hour and user.  Windows that begin and end
at full hours are sums over these rows, and users are counted once by grouping
them.  A refresh adds only the hours that it hasn't seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podlens.operators import tables
from podlens.session import path_exists

WINDOW_DAYS, CHANGE_DAYS = 30, 1
METRICS = ("total_events", "unique_users", "average_completion")


def _before(as_of: str, days: int = 0, hours: int = 0) -> Column:
    return F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(days), F.lit(hours))


def hourly_parts(events: DataFrame) -> DataFrame:
    """Rows, completions and their exact sum of each tenant, user and hour."""
    completion = F.col("completion_percentage").cast("decimal(20,10)")
    return events.where("event_timestamp is not null").groupBy(
        "tenant_id", "user_id", F.date_trunc("hour", "event_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.count("completion_percentage").alias("completions"),
        F.sum(completion).cast("decimal(30,10)").alias("completion_sum"))


def dashboard_metrics(parts: DataFrame, as_of: str) -> DataFrame:
    """Each tenant's metrics at ``as_of``, a full hour, and their change over 24 hours.

    Returns ``tenant_id``, ``metric_name``, ``metric_value``,
    ``metric_change_24h`` and ``last_updated`` for tenants with events in
    either window.
    """
    def inside(days_ago: int) -> Column:
        return (F.col("hour") >= _before(as_of, days_ago + WINDOW_DAYS)) & (F.col("hour") < _before(as_of, days_ago))

    now, before = inside(0), inside(CHANGE_DAYS)

    def sums(mark: str, within: Column) -> list[Column]:
        return [F.sum(F.when(within, F.col(c)).otherwise(0)).alias(f"{mark}_{c}") for c in ("events", "completions", "completion_sum")]

    # One row for each user first, so that a tenant with most of the events is summed up by many tasks.
    users = parts.where(now | before).groupBy("tenant_id", "user_id").agg(*sums("now", now), *sums("before", before))
    tenants = users.groupBy("tenant_id").agg(*(
        total for mark in ("now", "before") for total in (
            F.sum(f"{mark}_events").cast("double").alias(f"{mark}_total_events"),
            F.count_if((F.col(f"{mark}_events") > 0) & F.col("user_id").isNotNull()).cast("double").alias(f"{mark}_unique_users"),
            (F.sum(f"{mark}_completion_sum").cast("double") / F.nullif(F.sum(f"{mark}_completions"), F.lit(0))).alias(f"{mark}_average_completion"))))
    metrics = F.array(*(F.struct(F.lit(name).alias("metric_name"), F.col(f"now_{name}").alias("metric_value"),
                                 (F.col(f"now_{name}") - F.col(f"before_{name}")).alias("metric_change_24h")) for name in METRICS))
    return tenants.select("tenant_id", F.inline(metrics)).withColumn("last_updated", _before(as_of))


def refresh_dashboard(spark: SparkSession, events: DataFrame, root: str, as_of: str) -> DataFrame:
    """Bring the metric table below ``root`` up to date and return it.

    Only hours since the last refresh are read from ``events``, and those of
    events that were loaded since then: a late event adds to its old hour.
    ``events`` needs ``ingestion_timestamp`` for that.  The refresh covers
    what was loaded by then; repeating it changes nothing.
    """
    if not as_of.endswith(":00:00"):
        raise ValueError(f"{as_of} is not a full hour")
    store = f"{root}/hourly"
    done = spark.read.parquet(store).agg(F.max("loaded_until")).first()[0] if path_exists(spark, store) else None
    upto = events.agg(F.max("ingestion_timestamp")).first()[0]
    if upto is not None and (done is None or upto > done):
        new = events if done is None else events.where(F.col("ingestion_timestamp") > F.lit(done))
        hourly_parts(new).withColumn("loaded_until", F.lit(upto)).write.mode("append").parquet(store)
    if not path_exists(spark, store):
        hourly_parts(events).withColumn("loaded_until", F.lit(None).cast("timestamp")).write.parquet(store)
    tables.write_next(dashboard_metrics(spark.read.parquet(store), as_of), f"{root}/dashboard_metrics")
    return read_dashboard(spark, root)


def read_dashboard(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest metric table, or None before the first refresh."""
    return tables.read_latest(spark, f"{root}/dashboard_metrics")


def latest_metrics(metrics: DataFrame, as_of: str, hours: int = 1) -> DataFrame:
    """Metrics that were updated within the last ``hours`` hours before ``as_of``, or at it."""
    return metrics.where((F.col("last_updated") >= _before(as_of, hours=hours)) & (F.col("last_updated") <= _before(as_of)))
