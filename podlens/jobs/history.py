"""History, retention and persisted-table jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podlens.jobs import AS_OF
from podlens.operators import erasure, tables
from podlens.plans import warehouse as wh
from podlens.session import run_dir, state_dir
from podlens.sources.tables import Sources
from podlens.streaming.landing import expire_partitions, write_partitioned

# Days of data each layer keeps; gold tables never expire.
RETENTION_DAYS = {"bronze": 30, "silver": 60, "gold": None}


def retention_start(layer: str, as_of: str) -> str | None:
    """First day a layer keeps at ``as_of`` (None: keep everything)."""
    import datetime as dt
    days = RETENTION_DAYS[layer]
    if days is None:
        return None
    day = dt.datetime.fromisoformat(str(as_of)).date()
    return (day - dt.timedelta(days=days)).isoformat()


def _history_job(spark: SparkSession, source_dir: str, name: str, build, columns) -> DataFrame:
    """Replay the staged loads onto the history that earlier runs stored, persist the new version."""
    root = state_dir(spark, name, source_dir)
    staged = wh.stage_podcasts(Sources(spark, source_dir).rss_feeds)
    stored = tables.read_latest(spark, root)
    history = build(staged, stored)
    tables.write_next(history, root)
    return tables.read_latest(spark, root).select(*columns)


def podcast_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    cols = [*wh.HISTORY_COLUMNS, "valid_from", "valid_to", "is_current", "change_type"]
    return _history_job(spark, source_dir, "podcast_history", wh.podcast_history_scd2, cols)


def podcast_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    cols = [*wh.SNAPSHOT_COLUMNS, "valid_from", "valid_to"]
    return _history_job(spark, source_dir, "podcast_snapshot", wh.podcast_snapshot, cols)


def erase_users(requested: DataFrame, root: str) -> DataFrame:
    """Carry out erasure requests on the stored tables below ``root``: raw events, messages, audit log and event fact.

    The audit log stays as a security record without what identifies the user.
    A message that isn't valid JSON is judged by its key alone.
    """
    sender = F.from_json("value", "user_id string")["user_id"]
    return erasure.erase_users([
        erasure.ErasedTable("listening_events", f"{root}/listening_events"),
        erasure.ErasedTable("event_stream", f"{root}/event_stream", ("key", sender)),
        erasure.ErasedTable("audit_log", f"{root}/audit_log", emptied=("user_id", "ip_address", "session_id")),
        erasure.ErasedTable("fct_listening_events", f"{root}/fct_listening_events")], requested)


def apply_retention(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Land bronze events by day, then drop day partitions older than 30 days."""
    events = Sources(spark, source_dir).listening_events
    path = f"{run_dir(spark, 'bronze_events')}/listening_events"
    write_partitioned(events.withColumn("event_date", F.to_date("event_timestamp")), path,
                      "event_date", cluster_by=["tenant_id", "user_id", "episode_id"])
    keep_from = retention_start("bronze", as_of)
    expire_partitions(spark, path, "event_date", keep_from)
    expire_partitions(spark, path, "event_date", keep_from)
    return spark.read.parquet(path).select(*events.columns, "event_date")
