"""The podcast warehouse: staged (silver) views, dimensions, the event fact
and the per-podcast performance mart.

Each model is a DataFrame function, so a caller can compose the whole build
into one Catalyst plan (``podcast_performance(*build(...))``) or persist any
stage.  Dependencies::

    rss_feeds -> stage_podcasts -> dim_podcast_current --+
    rss_episodes -> stage_episodes -> dim_episodes ------+-> podcast_performance
    listening_events -> stage_events -> fct_listening_events -+

Scale notes: the only full-size shuffles are the event dedup by ``event_id``
(a partial ``max_by`` aggregate) and the aggregates; the fact's join to the
episode dimension is left to adaptive execution, which broadcasts the
dimension when its measured size is under the threshold and otherwise splits
the hot episode's partition (one episode may hold a large share of events).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podlens.functions.scores import engagement_score, platform_weight_decimal
from podlens.functions.text import extract_or_null, surrogate_key, trim_ws
from podlens.operators.core import exact_avg, latest_per_key
from podlens.operators.history import replay_history
from podlens.operators.incremental import latest_copies

# Rows ingested before this instant are ignored by the staging models.
DEFAULT_START = "2020-01-01 00:00:00"
# Open-ended validity of current dimension rows.
OPEN_END_DATE = "9999-12-31"

# Patterns pulled from the RSS document; the first match anywhere counts and
# tags are case-sensitive.
LANGUAGE_PATTERN = r"<language>([^<]+)</language>"
CATEGORY_PATTERN = r"<category>([^<]+)</category>"
ITUNES_AUTHOR_PATTERN = r"<itunes:author>([^<]+)</itunes:author>"
AUTHOR_PATTERN = r"<author>([^<]+)</author>"
LINK_PATTERN = r"<link>([^<]+)</link>"
ITUNES_IMAGE_PATTERN = r'<itunes:image href="([^"]+)"'
IMAGE_URL_PATTERN = r"<image><url>([^<]+)</url></image>"
EXPLICIT_PATTERN = r"<itunes:explicit>([^<]+)</itunes:explicit>"
EPISODE_NUMBER_PATTERN = r"<itunes:episode>(\d+)</itunes:episode>"

# Source systems in tie-break order when two rows of a podcast share a time.
SOURCE_PRIORITY = ("rss", "spotify", "apple")


def _ts(value: str | dt.datetime) -> Column:
    return F.lit(str(value)).cast("timestamp")


def stage_podcasts(feeds: DataFrame, start: str = DEFAULT_START) -> DataFrame:
    """Clean raw feed rows: hashed key, trimmed text, RSS fields, richness, change hash."""
    raw = F.col("raw_content")
    desc_len = F.length(trim_ws("description"))
    explicit = extract_or_null(raw, EXPLICIT_PATTERN)
    staged = (
        feeds.where(F.col("ingestion_timestamp") >= _ts(start))
        .where(F.col("title").isNotNull() & F.col("feed_url").isNotNull()
               & (trim_ws("title") != "") & (trim_ws("feed_url") != ""))
        .select(
            surrogate_key("feed_url").alias("podcast_id"),
            "feed_url",
            trim_ws("title").alias("podcast_title"),
            trim_ws("description").alias("podcast_description"),
            F.coalesce(extract_or_null(raw, LANGUAGE_PATTERN), F.lit("en")).alias("language"),
            F.coalesce(extract_or_null(raw, CATEGORY_PATTERN), F.lit("General")).alias("category"),
            F.coalesce(extract_or_null(raw, ITUNES_AUTHOR_PATTERN),
                       extract_or_null(raw, AUTHOR_PATTERN), F.lit("Unknown")).alias("author"),
            extract_or_null(raw, LINK_PATTERN).alias("website_url"),
            F.coalesce(extract_or_null(raw, ITUNES_IMAGE_PATTERN),
                       extract_or_null(raw, IMAGE_URL_PATTERN)).alias("image_url"),
            F.coalesce(explicit.isin("true", "yes"), F.lit(False)).alias("explicit_flag"),
            extract_or_null(raw, EPISODE_NUMBER_PATTERN).try_cast("int").alias("total_episodes"),
            "published_date",
            "ingestion_timestamp",
            "source_type",
            F.when(F.col("description").isNotNull() & (desc_len > 100), 3)
            .when(F.col("description").isNotNull() & (desc_len > 50), 2)
            .when(F.col("description").isNotNull() & (desc_len > 0), 1)
            .otherwise(0).alias("content_richness_score"),
        )
    )
    return staged.withColumn(
        "content_hash",
        surrogate_key("podcast_title", "podcast_description", "category", "author"))


def stage_episodes(episodes: DataFrame, start: str = DEFAULT_START) -> DataFrame:
    """Clean raw episode rows: hashed keys, trimmed text, minutes to one place."""
    minutes = F.round(F.col("duration_seconds").cast("decimal(20,0)") / F.lit(60), 1)
    return (
        episodes.where(F.col("ingestion_timestamp") >= _ts(start))
        .where(F.col("episode_id").isNotNull() & F.col("title").isNotNull()
               & (trim_ws("title") != ""))
        .select(
            surrogate_key("episode_id").alias("episode_key"),
            "episode_id",
            surrogate_key("feed_url").alias("podcast_id"),
            "feed_url",
            trim_ws("title").alias("episode_title"),
            trim_ws("description").alias("episode_description"),
            "duration_seconds",
            minutes.cast("double").alias("duration_minutes"),
            "episode_number",
            "published_date",
            "audio_url",
            "ingestion_timestamp",
            "source_type",
        )
    )


def completion_fraction() -> Column:
    return F.col("completion_percentage") / F.lit(100.0)


def stage_events(events: DataFrame, start: str = DEFAULT_START, more: Sequence[str] = ()) -> DataFrame:
    """Stage raw events, with ``more`` of their columns: episode hash key and completion as a fraction; no dedup."""
    return (
        events.where(F.col("ingestion_timestamp") >= _ts(start))
        .select(
            "event_id", "user_id", "episode_id",
            surrogate_key("episode_id").alias("episode_key"),
            "session_id", "event_type", "event_timestamp", "position_seconds",
            "completion_percentage",
            completion_fraction().alias("completion_fraction"),
            "platform", "device_type", "location_country", "ingestion_timestamp", *more,
        )
    )


def source_rank(c: str) -> Column:
    """Higher is preferred: rss, then spotify, then apple, then anything else."""
    col = F.col(c)
    n = len(SOURCE_PRIORITY)
    expr = F.when(col == SOURCE_PRIORITY[0], F.lit(n))
    for i, name in enumerate(SOURCE_PRIORITY[1:], start=1):
        expr = expr.when(col == name, F.lit(n - i))
    return expr.otherwise(F.lit(0))


def latest_podcast_rows(staged: DataFrame, keys: tuple[str, ...] = ("podcast_id",)) -> DataFrame:
    """Newest staged row per key; equal times prefer rss, spotify, apple."""
    ranked = staged.withColumn("_source_rank", source_rank("source_type"))
    latest = latest_per_key(ranked, list(keys), ["ingestion_timestamp", "_source_rank"])
    return latest.drop("_source_rank")


def dim_podcast_current(staged: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Podcast dimension: the newest staged row per podcast as the current version."""
    latest = latest_podcast_rows(staged)
    return latest.select(
        "podcast_id", "podcast_title", "podcast_description", "category", "language",
        "author", "website_url",
        F.col("feed_url").alias("rss_feed_url"),
        "image_url", "explicit_flag", "total_episodes", "content_hash",
        F.col("source_type").alias("source_system"),
        F.col("ingestion_timestamp").alias("source_updated_at"),
        F.to_date(_ts(as_of)).alias("effective_date"),
        F.lit(OPEN_END_DATE).cast("date").alias("expiration_date"),
        F.lit(True).alias("is_current"),
    )


def duration_bucket(seconds: str | Column) -> Column:
    """long (>= 3600 s), medium (>= 1800 s), else short (NULL included)."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.when(s >= 3600, "long").when(s >= 1800, "medium").otherwise("short")


def dim_episodes(staged_episodes: DataFrame, podcasts: DataFrame) -> DataFrame:
    """Episode dimension: newest staged row per episode plus podcast attributes."""
    return describe_episodes(latest_per_key(staged_episodes, ["episode_id"], ["ingestion_timestamp"]), podcasts)


def describe_episodes(latest: DataFrame, podcasts: DataFrame, *more: str) -> DataFrame:
    """Dimension rows, and ``more`` columns, of one staged row per episode."""
    pods = podcasts.select("podcast_id", "podcast_title", "category", "author")
    return latest.join(pods, "podcast_id", "left").select(
        "episode_key", "episode_id", "podcast_id", "episode_title", "episode_description",
        "duration_seconds", "duration_minutes",
        duration_bucket("duration_seconds").alias("duration_category"),
        "episode_number", "published_date", "audio_url",
        "podcast_title", "category", "author", *more,
    )


FACT_COLUMNS = (
    "event_id", "user_id", "session_id", "episode_id", "episode_key", "podcast_id",
    "event_type", "event_timestamp", "position_seconds", "completion_percentage",
    "completion_fraction", "platform", "device_type", "location_country",
    "episode_duration_seconds", "platform_weight", "engagement_score", "ingestion_timestamp",
)


def build_fact_rows(staged_events: DataFrame, episodes: DataFrame) -> DataFrame:
    """Join staged events to episodes and score them (no dedup)."""
    return score_events(join_episodes(staged_events, episodes))


def join_episodes(staged_events: DataFrame, episodes: DataFrame) -> DataFrame:
    """Staged events with what ``score_events`` needs of their episodes."""
    eps = episodes.select("episode_id", "episode_key", "podcast_id",
                          F.col("duration_seconds").alias("_duration"))
    rows = staged_events.drop("episode_key") if "episode_key" in staged_events.columns \
        else staged_events
    return rows.join(eps, "episode_id", "left")


def score_events(joined: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Fact rows of joined events, with ``more`` of their columns; all that this adds comes from the row itself."""
    weight = platform_weight_decimal("platform")
    duration = F.coalesce(F.col("_duration"), F.lit(0)).cast("long")
    return joined.select(
        *[c for c in FACT_COLUMNS[:14] if c not in ("episode_key", "podcast_id")],
        "episode_key", "podcast_id",
        duration.alias("episode_duration_seconds"),
        weight.cast("double").alias("platform_weight"),
        engagement_score("completion_percentage", duration, weight).alias("engagement_score"),
        "ingestion_timestamp", *more,
    ).select(*FACT_COLUMNS, *more)


def latest_events(staged_events: DataFrame) -> DataFrame:
    """One row per non-NULL event id: the latest load of it."""
    return latest_per_key(staged_events.where(F.col("event_id").isNotNull()),
                          ["event_id"], ["ingestion_timestamp"])


def find_latest_events(staged_events: DataFrame) -> DataFrame:
    """``latest_events`` for jobs that store the events: it runs a job to find repeated ids, and shuffles only those."""
    return latest_copies(staged_events.where(F.col("event_id").isNotNull()), "event_id", ["ingestion_timestamp"])


def fct_listening_events(staged_events: DataFrame, episodes: DataFrame) -> DataFrame:
    """Event fact: one row per event id, joined to its episode and scored.

    The episode key comes from the dimension, so the staged per-event hash is
    dropped before the dedup shuffle.
    """
    return build_fact_rows(latest_events(staged_events.drop("episode_key")), episodes)


def podcast_performance(podcasts: DataFrame, episodes: DataFrame, fact: DataFrame) -> DataFrame:
    """Per current podcast: catalogue, listening volume, listeners and engagement.

    Both sides are aggregated before they are joined to the dimension, so the
    joins see one row per podcast.
    """
    ep_stats = episodes.groupBy("podcast_id").agg(
        F.count(F.lit(1)).alias("total_episodes"),
        exact_avg("duration_minutes", 1).alias("avg_episode_minutes"))
    ev_stats = fact.where(F.col("podcast_id").isNotNull()).groupBy("podcast_id").agg(
        F.count(F.lit(1)).alias("total_listening_events"),
        F.count_distinct("user_id").alias("unique_listeners"),
        F.count_distinct("session_id").alias("total_sessions"),
        F.count_if(F.col("event_type") == "complete").alias("completions"),
        exact_avg("completion_fraction", 3).alias("avg_completion_rate"),
        exact_avg("engagement_score", 1).alias("avg_engagement_score"))
    pods = podcasts.select("podcast_id", "podcast_title", "category", "author")
    out = pods.join(ep_stats, "podcast_id", "left").join(ev_stats, "podcast_id", "left")
    zero_l, zero_d = F.lit(0).cast("long"), F.lit(0.0)
    return out.select(
        "podcast_id", "podcast_title", "category", "author",
        F.coalesce("total_episodes", zero_l).alias("total_episodes"),
        F.coalesce("avg_episode_minutes", zero_d).alias("avg_episode_minutes"),
        F.coalesce("total_listening_events", zero_l).alias("total_listening_events"),
        F.coalesce("unique_listeners", zero_l).alias("unique_listeners"),
        F.coalesce("total_sessions", zero_l).alias("total_sessions"),
        F.coalesce("completions", zero_l).alias("completions"),
        F.coalesce("avg_completion_rate", zero_d).alias("avg_completion_rate"),
        F.coalesce("avg_engagement_score", zero_d).alias("avg_engagement_score"),
    )


def build(feeds: DataFrame, episodes: DataFrame, events: DataFrame,
          as_of: str | dt.datetime, start: str = DEFAULT_START):
    """All warehouse models as DataFrames, in dependency order."""
    sp = stage_podcasts(feeds, start)
    se = stage_episodes(episodes, start)
    sv = stage_events(events, start)
    dp = dim_podcast_current(sp, as_of)
    de = dim_episodes(se, dp)
    fct = fct_listening_events(sv, de)
    perf = podcast_performance(dp, de, fct)
    return {"stage_podcasts": sp, "stage_episodes": se, "stage_events": sv,
            "dim_podcast": dp, "dim_episodes": de, "fct_listening_events": fct,
            "podcast_performance": perf}


# Attributes whose change opens a new version of a podcast.
HISTORY_TRACKED = ("podcast_title", "podcast_description", "category", "author", "website_url",
                   "explicit_flag")
SNAPSHOT_TRACKED = ("podcast_title", "category", "author", "total_episodes", "explicit_flag")
HISTORY_COLUMNS = ("podcast_id", "podcast_title", "podcast_description", "category", "author",
                   "website_url", "explicit_flag", "total_episodes")
SNAPSHOT_COLUMNS = ("podcast_id", "podcast_title", "category", "author", "total_episodes",
                    "explicit_flag")


def podcast_loads(staged: DataFrame) -> DataFrame:
    """One row per podcast and load (distinct ingestion time), chosen as in the dimension."""
    return latest_podcast_rows(staged, keys=("podcast_id", "ingestion_timestamp"))


def podcast_history_scd2(staged: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Type-2 podcast history over the staged loads (incremental when history is given)."""
    return replay_history(podcast_loads(staged), "podcast_id", "ingestion_timestamp",
                          HISTORY_TRACKED, HISTORY_COLUMNS, history)


def podcast_snapshot(staged: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Snapshot history: versions change with title, category, author, episodes or explicit."""
    return replay_history(podcast_loads(staged), "podcast_id", "ingestion_timestamp",
                          SNAPSHOT_TRACKED, SNAPSHOT_COLUMNS, history, with_change_type=False)
