"""The listening-event stream: decode, enrich, land to bronze, window metrics.

The same stateless ``parse_event_stream`` serves a streaming DataFrame (from
a message broker or a folder of message files) and a batch DataFrame of the
same columns, so stream results can be checked against batch results.

The stream jobs follow the usual shape: decoded messages are appended to a
bronze table partitioned by event date (every message, valid or not, exactly
once through the sink's commit log and the query checkpoint), while valid
events feed five-minute tumbling-window metrics under a ten-minute
watermark, appended once per window after the watermark passes its end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from podlens.functions.scores import stream_engagement_score

# Fields of one listening-event message (JSON); the event time is ISO 8601 text.
EVENT_MESSAGE_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("episode_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("app_version", T.StringType()),
    T.StructField("location_country", T.StringType()),
    T.StructField("completion_percentage", T.DoubleType()),
    T.StructField("position_seconds", T.IntegerType()),
    T.StructField("skip_count", T.IntegerType()),
    T.StructField("rewind_count", T.IntegerType()),
    T.StructField("fast_forward_count", T.IntegerType()),
    T.StructField("pause_count", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
])

PARSED_COLUMNS = (
    "topic", "partition", "kafka_offset", "kafka_timestamp", "key", "event_id", "user_id",
    "episode_id", "session_id", "event_type", "platform", "completion_percentage",
    "position_seconds", "skip_count", "rewind_count", "event_timestamp", "event_date",
    "event_hour", "is_valid", "is_session_start", "is_session_end", "stream_engagement_score",
)

WINDOW = "5 minutes"
WATERMARK = "10 minutes"


def parse_event_stream(messages: DataFrame) -> DataFrame:
    """Decode message values and add date, hour, validity, session flags and the score.

    Values that are not valid JSON yield NULL event fields; the broker
    metadata (topic, partition, offset, broker time, key) is always kept.
    """
    msg = F.from_json(F.col("value"), EVENT_MESSAGE_SCHEMA, {"mode": "PERMISSIVE"})
    decoded = messages.select("topic", "partition", "kafka_offset", "kafka_timestamp", "key",
                              msg.alias("m"))
    ts = F.try_to_timestamp(F.col("m.timestamp"))
    flat = decoded.select(
        "topic", "partition", "kafka_offset", "kafka_timestamp", "key",
        *[F.col(f"m.{c}").alias(c) for c in (
            "event_id", "user_id", "episode_id", "session_id", "event_type", "platform",
            "completion_percentage", "position_seconds", "skip_count", "rewind_count")],
        ts.alias("event_timestamp"))
    return enrich_events(flat)


def enrich_events(events: DataFrame) -> DataFrame:
    """Stateless derived fields shared by the batch and streaming paths."""
    et = F.col("event_type")
    valid = (F.col("event_id").isNotNull() & F.col("user_id").isNotNull()
             & F.col("episode_id").isNotNull() & F.col("event_timestamp").isNotNull())
    return events.select(
        *[c for c in PARSED_COLUMNS[:16]],
        F.date_format("event_timestamp", "yyyy-MM-dd").alias("event_date"),
        F.hour("event_timestamp").alias("event_hour"),
        valid.alias("is_valid"),
        F.coalesce(et == "play", F.lit(False)).alias("is_session_start"),
        F.coalesce(et.isin("complete", "skip"), F.lit(False)).alias("is_session_end"),
        stream_engagement_score("completion_percentage", "position_seconds", "skip_count",
                                "rewind_count").alias("stream_engagement_score"),
    )


def write_bronze_stream(parsed: DataFrame, path: str, checkpoint: str,
                        trigger: dict | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Append every decoded message to bronze, partitioned by event date.

    ``trigger`` defaults to a 30-second processing-time trigger; tests pass
    ``{"availableNow": True}``.  The file sink's commit log makes a restart
    from ``checkpoint`` neither lose nor repeat a message.
    """
    trig = trigger or {"processingTime": "30 seconds"}
    return (parsed.writeStream.format(fmt).outputMode("append")
            .option("checkpointLocation", checkpoint).partitionBy("event_date")
            .trigger(**trig).start(path))


def read_bronze(spark, path: str) -> DataFrame:
    """The bronze table as written (the day partition comes back as its text)."""
    stored = spark.read.parquet(path)
    return stored.withColumn("event_date", F.col("event_date").cast("string")).select(*PARSED_COLUMNS)


def _window_cols() -> list[Column]:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def windowed_episode_metrics(parsed: DataFrame, window: str = WINDOW,
                             watermark: str = WATERMARK, exact: bool = True) -> DataFrame:
    """Tumbling-window metrics per episode and platform over valid events.

    Distinct listeners and sessions are exact (a set per window and group in
    the state store, bounded by the window's listeners); ``exact=False``
    switches to HyperLogLog sketches of fixed size for very large windows.
    """
    valid = parsed.where(F.col("is_valid")).withWatermark("event_timestamp", watermark)
    if exact:
        listeners = F.size(F.collect_set("user_id")).cast("long")
        sessions = F.size(F.collect_set("session_id")).cast("long")
    else:
        listeners = F.approx_count_distinct("user_id")
        sessions = F.approx_count_distinct("session_id")
    grouped = valid.groupBy(F.window("event_timestamp", window), "episode_id", "platform").agg(
        F.count(F.lit(1)).alias("total_events"), listeners.alias("unique_listeners"),
        sessions.alias("unique_sessions"),
        F.avg("completion_percentage").alias("avg_completion"),
        F.avg("stream_engagement_score").alias("avg_engagement"),
        F.count_if(F.col("event_type") == "complete").alias("completions"),
        F.count_if(F.col("event_type") == "skip").alias("skips"),
        F.count_if(F.col("event_type") == "download").alias("downloads"))
    return grouped.select(*_window_cols(), "episode_id", "platform", "total_events",
                          "unique_listeners", "unique_sessions", "avg_completion",
                          "avg_engagement", "completions", "skips", "downloads")


def approx_window_listeners(parsed: DataFrame, window: str = WINDOW, watermark: str = WATERMARK,
                            precision: int = 12) -> DataFrame:
    """Approximate distinct listeners per episode, platform and window.

    Each group keeps a HyperLogLog sketch that grows with its listeners up to
    2^precision registers, however many listeners a window has; small counts
    are estimated almost exactly.
    """
    valid = parsed.where(F.col("is_valid")).withWatermark("event_timestamp", watermark)
    grouped = valid.groupBy(F.window("event_timestamp", window), "episode_id", "platform").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", precision)).alias("approx_listeners"))
    return grouped.select(F.col("window.start").alias("window_start"), "episode_id", "platform",
                          "approx_listeners")


def write_metrics_stream(metrics: DataFrame, path: str, checkpoint: str,
                         trigger: dict | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Append each finished window once (one-minute trigger by default)."""
    trig = trigger or {"processingTime": "1 minute"}
    return (metrics.writeStream.format(fmt).outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(**trig).start(path))


def auth_failure_windows(audit: DataFrame, length: str = "1 hour", slide: str = "5 minutes",
                         watermark: str = WATERMARK, threshold: int = 5) -> DataFrame:
    """Sliding-window failed-login counts per address, kept at ``threshold`` or more.

    Only failed logins enter the state, and the watermark follows them.
    """
    fails = audit.where((F.col("event_type") == "failed_auth") & F.col("ip_address").isNotNull())
    counted = (fails.withWatermark("logged_at", watermark)
               .groupBy(F.window("logged_at", length, slide), "ip_address")
               .agg(F.count(F.lit(1)).alias("failures")))
    return counted.where(F.col("failures") >= threshold).select(
        *_window_cols(), "ip_address", "failures")
