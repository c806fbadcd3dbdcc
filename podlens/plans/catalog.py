"""Catalogue and KPI reports, freshness, table counts and the warehouse tests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podlens.functions.text import extract_or_null
from podlens.operators.core import exact_avg, top_n
from podlens.operators.quality import Check, failure_counts, null_profile
from podlens.plans.social import latest_feeds
from podlens.plans.warehouse import CATEGORY_PATTERN

EVENT_TYPES = ("play", "pause", "skip", "complete", "download")
DURATION_BUCKETS = ("short", "medium", "long")


def _ts(value) -> Column:
    return F.lit(str(value)).cast("timestamp")


def _ago(as_of, days: int = 0, hours: int = 0) -> Column:
    return _ts(as_of) - F.make_dt_interval(F.lit(days), F.lit(hours))


def _cross(*frames: DataFrame) -> DataFrame:
    """Combine one-row global aggregates side by side without a join.

    Each frame has exactly one row and its own columns; the rows are stacked
    (missing columns NULL) and each column keeps its single non-NULL value.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    cols = [c for f in frames for c in f.columns]
    return out.agg(*[F.max(c).alias(c) for c in cols])


def warehouse_kpis(podcasts: DataFrame, episodes: DataFrame, fact: DataFrame) -> DataFrame:
    """Current podcasts, episodes, events and mean engagement (one place)."""
    return _cross(
        podcasts.agg(F.count(F.lit(1)).alias("podcasts")),
        episodes.agg(F.count(F.lit(1)).alias("episodes")),
        fact.agg(F.count(F.lit(1)).alias("events"),
                 exact_avg("engagement_score", 1).alias("avg_engagement")))


def system_kpis(feeds: DataFrame, events: DataFrame, mentions: DataFrame, as_of) -> DataFrame:
    """One-row overview of raw feeds, events and mentions, with the last hour's events."""
    return _cross(
        feeds.agg(F.count_distinct("feed_url").alias("feeds"),
                  F.count_distinct("title").alias("titles")),
        events.agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"),
                   F.avg("completion_percentage").alias("avg_completion"),
                   F.count_distinct("platform").alias("platforms"),
                   F.count_if(F.col("event_timestamp") >= _ago(as_of, hours=1))
                   .alias("events_last_hour")),
        mentions.agg(F.count(F.lit(1)).alias("mentions"),
                     F.avg("sentiment_score").alias("avg_sentiment"),
                     F.count_distinct("platform").alias("social_platforms")),
    ).select("feeds", "titles", "events", "users", "avg_completion", "platforms", "mentions",
             "avg_sentiment", "social_platforms", "events_last_hour")


def activity_span(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Rows and earliest and latest activity for events and for mentions."""
    def span(df: DataFrame, name: str, ts: str) -> DataFrame:
        return df.agg(F.lit(name).alias("source"), F.count(F.lit(1)).alias("records"),
                      F.min(ts).alias("earliest"), F.max(ts).alias("latest"))
    return span(events, "listening_events", "event_timestamp").unionByName(
        span(mentions, "social_mentions", "mention_timestamp"))


def feed_catalog(feeds: DataFrame) -> DataFrame:
    """Per category of the latest feed documents: feeds, mean and largest episode counts."""
    latest = latest_feeds(feeds).withColumn(
        "category", F.coalesce(extract_or_null("raw_content", CATEGORY_PATTERN), F.lit("General")))
    return latest.groupBy("category").agg(
        F.count(F.lit(1)).alias("feeds"), F.avg("episode_count").alias("avg_episodes"),
        F.max("episode_count").alias("max_episodes"))


def list_podcasts(performance: DataFrame, limit: int = 20, offset: int = 0) -> DataFrame:
    """One page of podcasts ordered by listening volume (then id)."""
    ordered = performance.orderBy(F.desc("total_listening_events"), F.asc("podcast_id"))
    page = ordered.offset(offset).limit(limit) if offset else ordered.limit(limit)
    return page.select("podcast_id", "podcast_title", "category", "total_episodes",
                       "total_listening_events", "unique_listeners", "avg_completion_rate",
                       "avg_engagement_score")


def podcast_activity(episodes: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per podcast: episodes published in the ``days`` days before as_of."""
    day = F.to_date(_ts(as_of))
    recent = episodes.where((F.col("published_date") >= F.date_sub(day, days))
                            & (F.col("published_date") < day))
    return recent.groupBy("podcast_id").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.avg(F.length("episode_description").cast("double")).alias("avg_description_length"),
        F.min("published_date").alias("first_published"),
        F.max("published_date").alias("last_published"))


def ingestion_summary(feeds: DataFrame, as_of, hours: int = 1) -> DataFrame:
    """Feeds ingested in the last ``hours`` hours and the episodes they report."""
    recent = feeds.where(F.col("ingestion_timestamp") >= _ago(as_of, hours=hours))
    return recent.agg(F.count_distinct("feed_url").alias("feeds"),
                      F.sum("episode_count").alias("total_episodes"))


def tenant_kpis(events: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per tenant, from its own rows of the last ``days`` days: events, users, completion."""
    recent = events.where(F.col("event_timestamp") >= _ago(as_of, days=days))
    return recent.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"),
        F.avg("completion_percentage").alias("avg_completion"))


def _episodes_with_metrics(episodes: DataFrame, metrics: DataFrame) -> DataFrame:
    m = metrics.select("episode_id", "downloads", "avg_completion_rate")
    return episodes.join(m, "episode_id", "left")


def podcast_downloads(episodes: DataFrame, metrics: DataFrame, as_of, n: int = 100,
                      days: int = 30) -> DataFrame:
    """The n podcasts with the most downloads, with catalogue and recency figures."""
    rows = _episodes_with_metrics(episodes, metrics).where(F.col("podcast_id").isNotNull())
    since = F.date_sub(F.to_date(_ts(as_of)), days)
    grouped = rows.groupBy("podcast_id").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.coalesce(F.sum("downloads"), F.lit(0)).cast("long").alias("downloads"),
        F.avg("avg_completion_rate").alias("avg_completion"),
        F.max("published_date").alias("latest_episode"),
        F.count_if(F.col("published_date") >= since).alias("recent_episodes"))
    return top_n(grouped, [F.desc("downloads"), F.asc("podcast_id")], n)


def monthly_podcast_rollup(episodes: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per podcast and publication month: episodes, downloads, mean minutes."""
    rows = _episodes_with_metrics(episodes, metrics).where(F.col("podcast_id").isNotNull())
    return rows.groupBy("podcast_id", F.trunc("published_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("episodes"),
        F.coalesce(F.sum("downloads"), F.lit(0)).cast("long").alias("downloads"),
        F.avg("duration_minutes").alias("avg_duration_minutes"))


def search_episodes(episodes: DataFrame, text: str, as_of, days: int = 30,
                    n: int = 100) -> DataFrame:
    """Recent episodes whose title contains ``text`` (case-sensitive), newest first."""
    since = F.date_sub(F.to_date(_ts(as_of)), days)
    hits = episodes.where(F.contains(F.col("episode_title"), F.lit(text))
                          & (F.col("published_date") >= since))
    return top_n(hits.select("episode_id", "episode_title", "podcast_title", "published_date"),
                 [F.desc("published_date"), F.asc("episode_id")], n)


def table_counts(tables: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Row count per (layer, table) plus a grand total row."""
    parts = [df.agg(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
                    F.count(F.lit(1)).alias("row_count")) for layer, name, df in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    total = out.agg(F.lit("all").alias("layer"), F.lit("total").alias("table_name"),
                    F.sum("row_count").cast("long").alias("row_count"))
    return out.unionByName(total)


# Age limits in hours (warn, error) per raw source.
FRESHNESS_LIMITS = {
    "rss_feeds": (6, 12),
    "rss_episodes": (6, 12),
    "listening_events": (1, 6),
    "social_mentions": (6, 12),
}


def source_freshness(sources: Mapping[str, tuple[DataFrame, str]], as_of) -> DataFrame:
    """Each source's newest load time, its age at as_of and a pass / warn / error status."""
    parts = []
    for name, (df, ts) in sources.items():
        warn, error = FRESHNESS_LIMITS[name]
        newest = df.agg(F.max(ts).alias("newest"))
        age = (F.unix_micros(_ts(as_of)) - F.unix_micros(F.col("newest"))) / F.lit(3_600_000_000.0)
        parts.append(newest.select(
            F.lit(name).alias("source"), "newest", age.alias("age_hours"),
            F.when(F.col("newest").isNull(), "error").when(age > error, "error")
            .when(age > warn, "warn").otherwise("pass").alias("status")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL share per column of each table against a 5% limit and 100-row minimum."""
    parts = [null_profile(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_checks(raw: Mapping[str, DataFrame], models: Mapping[str, DataFrame]):
    """The warehouse's declared tests as (table name, DataFrame, checks)."""
    pod = models["dim_podcast"]
    eps = models["dim_episodes"]

    def nn(c):
        return Check("not_null", c)

    def un(c):
        return Check("unique", c)

    def rel(c, parent, parent_field):
        return Check("relationships", c, parent=parent, parent_field=parent_field)

    return [
        ("rss_feeds", raw["rss_feeds"],
         [nn("feed_url"), un("feed_url"), nn("published_date"), nn("ingestion_timestamp")]),
        ("rss_episodes", raw["rss_episodes"],
         [nn("episode_id"), un("episode_id"), nn("feed_url"), nn("published_date"),
          nn("ingestion_timestamp"), Check("between", "duration_seconds", lo=1, hi=36000)]),
        ("listening_events", raw["listening_events"],
         [nn("event_id"), un("event_id"), nn("user_id"), nn("episode_id"),
          nn("ingestion_timestamp"), Check("accepted_values", "event_type", values=EVENT_TYPES),
          Check("between", "completion_percentage", lo=0, hi=100)]),
        ("stage_episodes", models["stage_episodes"],
         [nn("episode_key"), un("episode_key"), nn("episode_id"), un("episode_id"),
          nn("podcast_id"), Check("between", "duration_seconds", lo=1, hi=36000)]),
        ("stage_events", models["stage_events"],
         [nn("event_id"), un("event_id"), nn("episode_id"),
          Check("accepted_values", "event_type", values=EVENT_TYPES),
          Check("between", "completion_fraction", lo=0, hi=1)]),
        ("dim_episodes", eps,
         [nn("episode_key"), un("episode_key"), nn("episode_id"), un("episode_id"),
          nn("podcast_id"), rel("podcast_id", pod, "podcast_id"),
          Check("accepted_values", "duration_category", values=DURATION_BUCKETS)]),
        ("fct_listening_events", models["fct_listening_events"],
         [nn("event_id"), un("event_id"), rel("episode_key", eps, "episode_key"),
          rel("podcast_id", pod, "podcast_id"),
          Check("accepted_values", "event_type", values=EVENT_TYPES),
          Check("between", "engagement_score", lo=0, hi=100)]),
        ("podcast_performance", models["podcast_performance"],
         [nn("podcast_id"), un("podcast_id"), rel("podcast_id", pod, "podcast_id"),
          Check("between", "avg_engagement_score", lo=0, hi=100),
          Check("between", "avg_completion_rate", lo=0, hi=1)]),
    ]


def warehouse_data_tests(raw: Mapping[str, DataFrame], models: Mapping[str, DataFrame]) -> DataFrame:
    """Failing-row counts of all 46 declared warehouse tests, passed or failed."""
    parts = [failure_counts(name, df, checks) for name, df, checks in warehouse_checks(raw, models)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tenant_scoped_events(events: DataFrame, tenant_ids: DataFrame | Sequence[str] | None,
                         admin: bool = False) -> DataFrame:
    """Rows of the caller's tenants only; an administrator sees every row.

    ``tenant_ids`` may be a list or a one-column DataFrame of ids (joined as a
    semi join, so a long tenant list never passes through Spark's driver).
    """
    if admin:
        return events
    if tenant_ids is None:
        return events.limit(0)
    if isinstance(tenant_ids, DataFrame):
        ids = tenant_ids.select(F.col(tenant_ids.columns[0]).alias("tenant_id")).distinct()
        return events.join(ids, "tenant_id", "left_semi").select(*events.columns)
    return events.where(F.col("tenant_id").isin(*list(tenant_ids)))
