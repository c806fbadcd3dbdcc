"""Stored warehouse tables brought up to date with newly arrived rows.

The event fact is kept by day.  A load rewrites the days of its own events, of
earlier copies of them, and of stored events whose episode arrived late or
changed; all other days stay as they are.  To find these days, only the ids and
load times of stored events are read.  Dimensions hold a row per podcast or
episode, far fewer than events, and are written anew.

Loads may be offered again or out of order: of two copies of a row the later
loaded one stays, and of equally late ones the stored one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podlens.operators import day_tables
from podlens.operators.core import broadcast_few, latest_per_key
from podlens.operators.day_tables import DAY, day_of
from podlens.plans import warehouse as wh

#: What a fact row takes from its event; the rest comes from the episode.
EVENT_COLUMNS = [c for c in wh.FACT_COLUMNS if c not in (
    "episode_key", "podcast_id", "episode_duration_seconds", "platform_weight", "engagement_score")]


def _newest(stored: DataFrame | None, new: DataFrame, key: str, order: Sequence) -> DataFrame:
    """One row per key of both tables; the stored row wins ties."""
    if stored is None:
        return new
    both = stored.withColumn("__stored", F.lit(1)).unionByName(new.withColumn("__stored", F.lit(0)))
    return latest_per_key(both, [key], [*order, "__stored"]).drop("__stored")


def merge_podcasts(stored: DataFrame | None, staged: DataFrame, as_of: str) -> DataFrame:
    """The podcast dimension after a load of staged feeds."""
    return _newest(stored, wh.dim_podcast_current(staged, as_of), "podcast_id",
                   ["source_updated_at", wh.source_rank("source_system")])


def merge_episodes(stored: DataFrame | None, staged: DataFrame, podcasts: DataFrame) -> DataFrame:
    """The episode dimension after a load, described by today's podcasts; it keeps each row's load time."""
    new = latest_per_key(staged, ["episode_id"], ["ingestion_timestamp"]).drop("feed_url", "source_type")
    known = None if stored is None else stored.select(new.columns)
    return wh.describe_episodes(_newest(known, new, "episode_id", ["ingestion_timestamp"]), podcasts, "ingestion_timestamp")


def changed_episodes(before: DataFrame | None, after: DataFrame) -> DataFrame | None:
    """Ids of episodes that are new or give their events another podcast or duration."""
    if before is None:
        return None
    what = F.struct("podcast_id", "duration_seconds")
    old = before.select("episode_id", what.alias("__old"))
    return after.select("episode_id", what.alias("__new")).join(old, "episode_id", "left").where(
        ~F.col("__new").eqNullSafe(F.col("__old"))).select("episode_id")


def _finished(joined: DataFrame) -> DataFrame:
    """Fact rows, with their day, of events that were shuffled without what follows from them."""
    rows = joined.withColumn("completion_fraction", wh.completion_fraction())
    return wh.score_events(rows).withColumn(DAY, day_of("event_timestamp"))


def merge_events(staged: DataFrame, episodes: DataFrame, root: str, changed: DataFrame | None = None) -> tuple[list[str], DataFrame | None]:
    """Merge staged events into the fact below ``root``.

    Returns the days that were written anew and the rows that they held before
    (None if there were none).  Stored events of the ``changed`` episodes are
    joined to their episode again.
    """
    spark = staged.sparkSession
    new = wh.find_latest_events(staged.select(EVENT_COLUMNS)).persist()
    known = None
    try:
        fact = day_tables.read(spark, root)
        if fact is None:
            touched, fresh = new.select(day_of("event_timestamp").alias(DAY)), new
        else:
            known = fact.select("event_id", F.col("ingestion_timestamp").alias("__stored"), DAY).join(
                new.select("event_id", "ingestion_timestamp"), "event_id").persist()
            older = F.col("__stored") < F.col("ingestion_timestamp")
            replaced, kept = (broadcast_few(known.where(which).select("event_id")) for which in (older, ~older))
            fresh = new.join(kept, "event_id", "left_anti")
            touched = fresh.select(day_of("event_timestamp").alias(DAY)).union(known.where(older).select(DAY))
            if changed is not None:
                touched = touched.union(fact.join(changed, "episode_id", "left_semi").select(DAY))
        days = [r[DAY] for r in touched.distinct().collect()]
        if not days:
            return days, None
        held = day_tables.read(spark, root, days)
        rows = fresh if held is None else fresh.unionByName(
            held.select(EVENT_COLUMNS).join(replaced, "event_id", "left_anti"))
        joined = wh.join_episodes(rows.drop("completion_fraction"), episodes)
        day_tables.replace_days(joined.withColumn(DAY, day_of("event_timestamp")), days, root, _finished)
        return days, held
    finally:
        new.unpersist()
        if known is not None:
            known.unpersist()


def count_changes(before: DataFrame | None, after: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row: how many keys are ``inserted``, ``updated`` in any column, or ``unchanged``.

    Rows are compared by 128 bits of hashes, so only these are shuffled with the keys.
    """
    values = [*columns, *(F.isnull(c) for c in columns)]  # a hash passes over NULLs
    row = F.struct(*(F.xxhash64(F.lit(part), *values) for part in (1, 2)))
    rows = after.select(*keys, row.alias("__new"))
    old = rows.select(*keys, F.col("__new").alias("__old")).limit(0) if before is None else before.select(
        *keys, row.alias("__old"))
    pairs = rows.join(old.withColumn("__known", F.lit(True)), list(keys), "left")
    same = F.col("__new").eqNullSafe(F.col("__old"))
    return pairs.agg(F.count_if(F.col("__known").isNull()).alias("inserted"),
                     F.count_if(F.col("__known").isNotNull() & ~same).alias("updated"),
                     F.count_if(F.col("__known").isNotNull() & same).alias("unchanged"))
