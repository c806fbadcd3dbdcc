"""Load listening-event messages from a stream into the event fact.

The fact keeps, for each event, the message with the latest broker time,
however late it arrives.  A micro-batch only appends its own rows to the
table's changes.  Once the changes hold a given share of the table they are
merged into its next version, so the work for each message stays the same
however large the fact has grown.  Readers merge what is still waiting.

A micro-batch that runs again after a crash appends rows that lose nothing
and add nothing: they are equal to those already there.  Messages that can't
be decoded, or lack an id, user, episode or time, go to a quarantine table
instead, each once.

One stream writes a fact at a time; several may take turns, each with a
checkpoint of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from podlens.operators import tables
from podlens.operators.core import latest_per_key
from podlens.plans import warehouse as wh
from podlens.session import path_exists
from podlens.streaming.events import EVENT_MESSAGE_SCHEMA

MESSAGE_ID = ("topic", "partition", "kafka_offset")
#: What decides between messages of one event, after their broker time.
ORDER = ("ingestion_timestamp", "kafka_offset", "partition", "topic")
#: Changes are merged when they hold this share of the table's rows.
MERGE_SHARE = 0.25


def decode_messages(messages: DataFrame) -> DataFrame:
    """Messages with their event's fields; the broker time is the event's load time."""
    event = F.from_json("value", EVENT_MESSAGE_SCHEMA, {"mode": "PERMISSIVE"})
    fields = [f.name for f in EVENT_MESSAGE_SCHEMA if f.name not in ("timestamp", "position_seconds")]
    rows = messages.select(*MESSAGE_ID, "value", F.col("kafka_timestamp").alias("ingestion_timestamp"), event.alias("e"))
    rows = rows.select(*MESSAGE_ID, "value", "ingestion_timestamp", *(F.col(f"e.{name}").alias(name) for name in fields),
                       F.col("e.position_seconds").cast("bigint").alias("position_seconds"),
                       F.try_to_timestamp("e.timestamp").alias("event_timestamp"))
    needed = ("event_id", "user_id", "episode_id", "event_timestamp")
    return rows.withColumn("is_valid", F.forall(F.array(*(F.col(c).isNotNull() for c in needed)), lambda known: known))


def fact_rows(decoded: DataFrame, episodes: DataFrame) -> DataFrame:
    """Fact rows of the valid messages, one for each event, with the message that each came from."""
    valid = decoded.where("is_valid").drop("value", "is_valid")
    latest = latest_per_key(valid, ["event_id"], ORDER)
    staged = wh.stage_events(latest, start="0001-01-01", more=MESSAGE_ID)
    return wh.score_events(wh.join_episodes(staged, episodes), more=MESSAGE_ID)


def _changes_path(spark: SparkSession, root: str) -> str:
    """Changes since the newest version; a new version starts with none."""
    done = tables.versions(spark, f"{root}/fact")
    return f"{root}/changes/after-{done[-1] if done else 0}"


def _merged(spark: SparkSession, root: str) -> DataFrame | None:
    changes = _changes_path(spark, root)
    parts = [tables.read_latest(spark, f"{root}/fact"), spark.read.parquet(changes) if path_exists(spark, changes) else None]
    parts = [part for part in parts if part is not None]
    if len(parts) < 2 and not path_exists(spark, changes):
        return parts[0] if parts else None
    return latest_per_key(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]), ["event_id"], ORDER)


def read_fact(spark: SparkSession, root: str) -> DataFrame | None:
    """The event fact with all changes so far, or None before the first message."""
    rows = _merged(spark, root)
    return None if rows is None else rows.select(*wh.FACT_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Messages that couldn't be used: ``topic``, ``partition``, ``kafka_offset``, ``value``."""
    return spark.read.parquet(f"{root}/quarantine").select(*MESSAGE_ID, "value")


def merge_changes(spark: SparkSession, root: str, least_share: float = 0.0) -> None:
    """Write the table's next version if its changes hold ``least_share`` of its rows."""
    changes = _changes_path(spark, root)
    if not path_exists(spark, changes):
        return
    table = tables.read_latest(spark, f"{root}/fact")
    if table is None or spark.read.parquet(changes).count() >= least_share * table.count():
        tables.write_next(_merged(spark, root), f"{root}/fact")


def _quarantine(rejected: DataFrame, path: str) -> None:
    """Append the messages that aren't there yet."""
    spark = rejected.sparkSession
    new = rejected.select(*MESSAGE_ID, "value", "ingestion_timestamp").dropDuplicates(list(MESSAGE_ID))
    since = new.agg(F.min("ingestion_timestamp")).first()[0]
    if since is None:
        return
    if path_exists(spark, path):
        known = spark.read.parquet(path).where(F.col("ingestion_timestamp") >= F.lit(since))
        new = new.join(known, list(MESSAGE_ID), "left_anti")
    new.write.mode("append").parquet(path)


def write_fact_stream(messages: DataFrame, episodes: DataFrame, root: str, checkpoint: str | None = None,
                      trigger: dict | None = None, merge_share: float = MERGE_SHARE) -> StreamingQuery:
    """Start loading a stream of messages into the fact below ``root``.

    ``messages`` is any streaming source with the columns ``topic``,
    ``partition``, ``kafka_offset``, ``kafka_timestamp`` and ``value``.
    ``trigger`` defaults to every 30 seconds.  The query goes on from
    ``checkpoint`` when it is started again.
    """

    def load(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        decoded = decode_messages(batch).persist()
        try:
            _quarantine(decoded.where("not is_valid"), f"{root}/quarantine")
            if not decoded.where("is_valid").isEmpty():
                fact_rows(decoded, episodes).write.mode("append").parquet(_changes_path(spark, root))
                merge_changes(spark, root, merge_share)
        finally:
            decoded.unpersist()

    return (messages.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint or f"{root}/_checkpoint")
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())
