"""Explicit schemas of the raw (bronze) tables and a schema-checked reader.

Every input is read with its declared schema, never inferred, so a changed
file layout fails loudly instead of silently retyping a column.  Parquet
column pruning and filter pushdown still apply: callers select and filter on
the returned DataFrame and Catalyst pushes both into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
TS, DT, B = T.TimestampType(), T.DateType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RSS_FEEDS = _schema(
    ("feed_url", S), ("title", S), ("description", S), ("published_date", DT),
    ("raw_content", S), ("ingestion_timestamp", TS), ("source_type", S),
    ("podcast_title", S), ("episode_count", L))

RSS_EPISODES = _schema(
    ("episode_id", S), ("feed_url", S), ("title", S), ("description", S),
    ("duration_seconds", L), ("published_date", DT), ("episode_number", L),
    ("audio_url", S), ("ingestion_timestamp", TS), ("source_type", S))

LISTENING_EVENTS = _schema(
    ("event_id", S), ("user_id", S), ("episode_id", S), ("session_id", S),
    ("event_type", S), ("event_timestamp", TS), ("position_seconds", L),
    ("completion_percentage", D), ("platform", S), ("device_type", S),
    ("location_country", S), ("user_type", S), ("tenant_id", S),
    ("app_version", S), ("skip_count", I), ("rewind_count", I),
    ("fast_forward_count", I), ("pause_count", I), ("ingestion_timestamp", TS))

EVENT_STREAM = _schema(
    ("topic", S), ("partition", I), ("kafka_offset", L), ("kafka_timestamp", TS),
    ("key", S), ("value", S))

SOCIAL_MENTIONS = _schema(
    ("mention_id", S), ("podcast_id", S), ("platform", S), ("mention_text", S),
    ("sentiment_score", D), ("mention_timestamp", TS), ("follower_count", L),
    ("author_username", S), ("retweet_count", L), ("like_count", L), ("url", S))

AUDIT_LOG = _schema(
    ("logged_at", TS), ("event_type", S), ("user_id", S), ("tenant_id", S),
    ("ip_address", S), ("user_agent", S), ("severity", S), ("session_id", S),
    ("details", T.MapType(S, S)))

QUERY_LOG = _schema(
    ("query_hash", S), ("job_id", S), ("execution_time", D), ("bytes_processed", L),
    ("bytes_billed", L), ("slot_time", L), ("cache_hit", B), ("logged_at", TS),
    ("query_text", S))

MODEL_CALLS = _schema(
    ("call_id", S), ("model_name", S), ("component", S), ("started_at", TS),
    ("latency_ms", D), ("batch_size", I), ("memory_mb", D), ("cache_hit", B),
    ("success", B), ("error", S))

TENANTS = _schema(
    ("tenant_id", S), ("name", S), ("domain", S), ("status", S), ("tier", S),
    ("quotas", T.MapType(S, L)), ("usage", T.MapType(S, L)), ("created_at", TS))

USAGE_CHANGES = _schema(
    ("change_id", S), ("tenant_id", S), ("resource", S), ("delta", L),
    ("changed_at", TS))

SCHEMAS: dict[str, T.StructType] = {
    "rss_feeds": RSS_FEEDS,
    "rss_episodes": RSS_EPISODES,
    "listening_events": LISTENING_EVENTS,
    "event_stream": EVENT_STREAM,
    "social_mentions": SOCIAL_MENTIONS,
    "audit_log": AUDIT_LOG,
    "query_log": QUERY_LOG,
    "model_calls": MODEL_CALLS,
    "tenants": TENANTS,
    "usage_changes": USAGE_CHANGES,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


class Sources:
    """Lazy access to the raw tables below one folder (``src.listening_events``)."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.source_dir, name)
