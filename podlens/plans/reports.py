"""Listening reports over raw events, the event fact and derived session tables.

All reports are single aggregates (partial + final, so a hot episode or user
is combined map-side before the shuffle), optionally followed by a small
second aggregate or a top-k.  Exact distinct counts use Spark's distinct
aggregation, which first groups by (key, value); that spreads a hot key over
many tasks instead of collecting its values in one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podlens.operators.percentiles import exact_percentiles
from podlens.operators.core import (breakdown, exact_avg, latest_per_key, round_half_up,
                                    share_pct, top_n)

COMPLETION = "completion_percentage"


def _ts(value: str | dt.datetime) -> Column:
    return F.lit(str(value)).cast("timestamp")


def _avg_completion(name: str = "avg_completion") -> Column:
    return F.avg(COMPLETION).alias(name)


def _events(name: str = "events") -> Column:
    return F.count(F.lit(1)).alias(name)


def _users(name: str = "users") -> Column:
    return F.count_distinct("user_id").alias(name)


# --- breakdowns and top lists ------------------------------------------------

def event_breakdown(events: DataFrame) -> DataFrame:
    """Events and mean completion by platform, by device and by event type."""
    return breakdown(events, ["platform", "device_type", "event_type"],
                     [_events(), _avg_completion()])


def platform_user_type_top(events: DataFrame, n: int = 5) -> DataFrame:
    """The n (platform, user type) pairs with the most events."""
    grouped = events.groupBy("platform", "user_type").agg(_events(), _avg_completion())
    return top_n(grouped, [F.desc("events"), F.asc_nulls_first("platform"),
                           F.asc_nulls_first("user_type")], n)


def top_users(events: DataFrame, n: int = 10) -> DataFrame:
    """The n users with the most events, with variety and completion range."""
    per_user = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("episode_id").alias("unique_episodes"),
        F.count_distinct("platform").alias("platforms"),
        F.count_distinct("device_type").alias("devices"),
        _avg_completion(),
        F.max(COMPLETION).alias("max_completion"),
        F.min(COMPLETION).alias("min_completion"))
    return top_n(per_user, [F.desc("total_events"), F.asc("user_id")], n)


def _user_n_m(events: DataFrame) -> DataFrame:
    return events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(COMPLETION).alias("m"))


def engagement_segment(n: Column, m: Column) -> Column:
    """High (n>=3, m>=70), Medium (n>=2, m>=50), Low (n>=1, m>=30), else Very Low."""
    return (F.when((n >= 3) & (m >= 70), "High").when((n >= 2) & (m >= 50), "Medium")
            .when((n >= 1) & (m >= 30), "Low").otherwise("Very Low"))


def listener_class(n: Column, m: Column) -> Column:
    """Power (n>=4 and m>=60), Active (n>=3 or m>=70), Regular (n>=2 or m>=50), else Casual."""
    return (F.when((n >= 4) & F.coalesce(m >= 60, F.lit(False)), "Power")
            .when((n >= 3) | F.coalesce(m >= 70, F.lit(False)), "Active")
            .when((n >= 2) | F.coalesce(m >= 50, F.lit(False)), "Regular")
            .otherwise("Casual"))


def engagement_segments(events: DataFrame) -> DataFrame:
    """Users per engagement segment, with the unweighted means of user figures."""
    users = _user_n_m(events).withColumn("segment", engagement_segment(F.col("n"), F.col("m")))
    return users.groupBy("segment").agg(
        F.count(F.lit(1)).alias("users"), F.avg("n").alias("avg_events"),
        F.avg("m").alias("avg_completion"))


def classify_users(events: DataFrame) -> DataFrame:
    """Users per listener class (Power, Active, Regular, Casual)."""
    users = _user_n_m(events).withColumn("user_class", listener_class(F.col("n"), F.col("m")))
    return users.groupBy("user_class").agg(
        F.count(F.lit(1)).alias("users"), F.avg("n").alias("avg_events"),
        F.avg("m").alias("avg_completion"))


def completion_by_event_type(events: DataFrame) -> DataFrame:
    """Count, mean, min, max and sample deviation of completion per event type."""
    return events.groupBy("event_type").agg(
        _events(), _avg_completion(), F.min(COMPLETION).alias("min_completion"),
        F.max(COMPLETION).alias("max_completion"),
        F.stddev_samp(COMPLETION).alias("stddev_completion"))


def usage_by(events: DataFrame, dim: str) -> DataFrame:
    """Per value of ``dim``: users, events, mean completion, events per user, >=80% events."""
    grouped = events.groupBy(dim).agg(
        _users(), _events(), _avg_completion(),
        F.count_if(F.col(COMPLETION) >= 80).alias("high_completion_events"))
    return grouped.select(
        dim, "users", "events", "avg_completion",
        F.try_divide(F.col("events").cast("double"), F.col("users").cast("double"))
        .alias("events_per_user"),
        "high_completion_events")


def popular_episodes(events: DataFrame, n: int = 10) -> DataFrame:
    """The n episodes with the most events (catalogue membership not required)."""
    per_ep = events.where(F.col("episode_id").isNotNull()).groupBy("episode_id").agg(
        F.count(F.lit(1)).alias("listens"), _users("listeners"), _avg_completion(),
        F.count_if(F.col(COMPLETION) >= 90).alias("full_listens"))
    return top_n(per_ep, [F.desc("listens"), F.asc("episode_id")], n)


def content_diversity(events: DataFrame, n: int = 10) -> DataFrame:
    """Users with >= 2 events ranked by distinct episodes per event."""
    per_user = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        _events(), F.count_distinct("episode_id").alias("unique_episodes"))
    scored = per_user.where(F.col("events") >= 2).withColumn(
        "diversity", F.col("unique_episodes").cast("double") / F.col("events").cast("double"))
    return top_n(scored, [F.desc("diversity"), F.desc("events"), F.asc("user_id")], n)


def completion_band(c: Column) -> Column:
    """Six completion bands; NULL and values above 100 land in the last."""
    return (F.when(c < 10, "0-10").when(c < 25, "10-25").when(c < 50, "25-50")
            .when(c < 75, "50-75").when(c < 90, "75-90").otherwise("90-100"))


def dropoff_distribution(events: DataFrame) -> DataFrame:
    """Events, users and mean completion per completion band."""
    banded = events.withColumn("band", completion_band(F.col(COMPLETION)))
    return banded.groupBy("band").agg(_events(), _users(), _avg_completion())


def platform_share(events: DataFrame) -> DataFrame:
    """Per platform: events, users, mean completion and percent of all events."""
    grouped = events.groupBy("platform").agg(_events(), _users(), _avg_completion())
    total = F.sum("events").over(Window.partitionBy())
    return grouped.withColumn("share_pct", share_pct("events", total))


def engagement_level(avg: Column) -> Column:
    return F.when(avg > 80, "high").when(avg > 50, "medium").otherwise("low")


def user_type_levels(events: DataFrame) -> DataFrame:
    """Per user type: users, mean completion and an engagement level."""
    grouped = events.groupBy("user_type").agg(_users(), _avg_completion())
    return grouped.withColumn("level", engagement_level(F.col("avg_completion")))


def _micros(c: Column) -> Column:
    return F.unix_micros(c)


def user_type_mix(events: DataFrame) -> DataFrame:
    """Per user type: events, users, sessions, completion, session length, share."""
    grouped = events.groupBy("user_type").agg(
        _events(), _users(), F.count_distinct("session_id").alias("sessions"), _avg_completion())
    sessions = (events.where(F.col("session_id").isNotNull())
                .groupBy("user_type", "session_id")
                .agg(((_micros(F.max("event_timestamp")) - _micros(F.min("event_timestamp")))
                      / F.lit(60_000_000.0)).alias("minutes"))
                .groupBy("user_type").agg(F.avg("minutes").alias("avg_session_minutes")))
    out = grouped.join(sessions, grouped["user_type"].eqNullSafe(sessions["user_type"]), "left")
    total = F.sum("events").over(Window.partitionBy())
    return out.select(
        grouped["user_type"], "events", "users", "sessions", "avg_completion",
        "avg_session_minutes", round_half_up(share_pct("events", total), 2).alias("share_pct"))


def recent_activity(events: DataFrame, as_of: str | dt.datetime, hours: int = 1) -> DataFrame:
    """Activity since as_of minus ``hours`` by platform and by user type."""
    since = _ts(as_of) - F.make_dt_interval(F.lit(0), F.lit(hours))
    recent = events.where(F.col("event_timestamp") >= since)
    return breakdown(recent, ["platform", "user_type"],
                     [_events(), _users(), F.count_distinct("session_id").alias("sessions"),
                      _avg_completion()])


# --- reports on the event fact ------------------------------------------------

def platform_engagement(fact: DataFrame) -> DataFrame:
    """Per platform of the fact: events and mean engagement (one place)."""
    return fact.groupBy("platform").agg(
        _events(), exact_avg("engagement_score", 1).alias("avg_engagement"))


def event_mix(fact: DataFrame) -> DataFrame:
    """Events per event type of the fact."""
    return fact.groupBy("event_type").agg(_events())


def top_scored_episodes(fact: DataFrame, episodes: DataFrame, n: int = 10) -> DataFrame:
    """Top n (podcast title, episode title, bucket) groups by mean engagement."""
    eps = episodes.select("episode_id", "podcast_title", "episode_title", "duration_category")
    joined = fact.select("episode_id", "engagement_score").join(eps, "episode_id")
    grouped = joined.groupBy("podcast_title", "episode_title", "duration_category").agg(
        exact_avg("engagement_score", 1).alias("avg_engagement"), _events())
    return top_n(grouped, [F.desc_nulls_last("avg_engagement"), F.desc("events"),
                           F.asc_nulls_first("podcast_title"), F.asc_nulls_first("episode_title"),
                           F.asc_nulls_first("duration_category")], n)


def daily_podcast_metrics(fact: DataFrame) -> DataFrame:
    """Per UTC day and podcast: events, listeners, completion, engagement, minutes."""
    rows = fact.where(F.col("podcast_id").isNotNull() & F.col("event_timestamp").isNotNull())
    minutes = F.col("episode_duration_seconds") * F.col("completion_fraction") / F.lit(60.0)
    return rows.groupBy(F.to_date("event_timestamp").alias("metric_date"), "podcast_id").agg(
        F.count(F.lit(1)).alias("total_events"), _users("unique_listeners"),
        F.avg("completion_fraction").alias("avg_completion_rate"),
        F.avg("engagement_score").alias("avg_engagement_score"),
        F.sum(minutes).alias("listening_minutes"))


def episode_metrics(fact: DataFrame) -> DataFrame:
    """Per episode with events: downloads, mean completion, engagement on 0-1."""
    return fact.where(F.col("episode_id").isNotNull()).groupBy("episode_id").agg(
        F.count_if(F.col("event_type") == "download").alias("downloads"),
        F.avg("completion_fraction").alias("avg_completion_rate"),
        (F.avg("engagement_score") / F.lit(100.0)).alias("avg_engagement"))


def latest_episode_durations(episodes: DataFrame) -> DataFrame:
    """Duration of each episode id from its latest raw row."""
    latest = latest_per_key(episodes.select("episode_id", "duration_seconds", "ingestion_timestamp")
                            .where(F.col("episode_id").isNotNull()),
                            ["episode_id"], ["ingestion_timestamp"])
    return latest.select("episode_id", "duration_seconds")


def _events_with_minutes(events: DataFrame, episodes: DataFrame) -> DataFrame:
    ev = latest_per_key(events.where(F.col("event_id").isNotNull()),
                        ["event_id"], ["ingestion_timestamp"])
    durations = latest_episode_durations(episodes)
    joined = ev.join(durations, "episode_id", "left")
    minutes = (F.coalesce(F.col("duration_seconds"), F.lit(0)).cast("double")
               * F.coalesce(F.col(COMPLETION), F.lit(0.0)) / F.lit(100.0) / F.lit(60.0))
    return joined.withColumn("minutes", minutes)


def daily_user_engagement(events: DataFrame, episodes: DataFrame) -> DataFrame:
    """Per tenant, user and UTC day: minutes, sessions, episodes, completion."""
    rows = _events_with_minutes(events, episodes).where(
        F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
    return rows.groupBy("tenant_id", "user_id",
                        F.to_date("event_timestamp").alias("activity_date")).agg(
        F.sum("minutes").alias("total_minutes"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("episode_id").alias("episodes"),
        _avg_completion())


def listening_sessions(events: DataFrame, episodes: DataFrame) -> DataFrame:
    """Per session and episode: tenant and user of the first event, start, minutes, top completion."""
    rows = _events_with_minutes(events, episodes).where(
        F.col("session_id").isNotNull() & F.col("episode_id").isNotNull()
        & F.col("event_timestamp").isNotNull())
    first = F.min_by(F.struct("tenant_id", "user_id"), F.col("event_timestamp"))
    out = rows.groupBy("session_id", "episode_id").agg(
        first.alias("_first"),
        F.min("event_timestamp").alias("session_start_time"),
        F.sum("minutes").alias("session_duration_minutes"),
        F.max(COMPLETION).alias(COMPLETION))
    return out.select("session_id", "episode_id", F.col("_first.tenant_id").alias("tenant_id"),
                      F.col("_first.user_id").alias("user_id"), "session_start_time",
                      "session_duration_minutes", COMPLETION)


def user_types(events: DataFrame) -> DataFrame:
    """Each user's most frequent user type (ties: the smallest)."""
    counts = events.where(F.col("user_id").isNotNull() & F.col("user_type").isNotNull()) \
        .groupBy("user_id", "user_type").agg(F.count(F.lit(1)).alias("n"))
    best = F.min_by("user_type", F.struct((-F.col("n")).alias("neg_n"), F.col("user_type")))
    return counts.groupBy("user_id").agg(best.alias("user_type"))


def segment_engagement(sessions: DataFrame, events: DataFrame, as_of: str | dt.datetime,
                       days: int = 30, tenant_id: str | None = None) -> DataFrame:
    """One tenant's recent sessions: per-user habits averaged within each user type.

    Without ``tenant_id`` the smallest tenant id among the sessions is used.
    """
    since = _ts(as_of) - F.make_dt_interval(F.lit(days))
    if tenant_id is None:
        chosen = sessions.agg(F.min("tenant_id").alias("_tenant"))
        rows = sessions.join(chosen, sessions["tenant_id"] == chosen["_tenant"]).drop("_tenant")
    else:
        rows = sessions.where(F.col("tenant_id") == tenant_id)
    rows = rows.where(F.col("session_start_time") >= since)
    per_user = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("session_duration_minutes").alias("total_minutes"),
        F.avg("session_duration_minutes").alias("avg_session_minutes"),
        F.count_distinct("episode_id").alias("episodes"),
        F.avg(COMPLETION).alias("avg_completion"),
        F.count_distinct(F.to_date("session_start_time")).alias("active_days"))
    typed = per_user.join(user_types(events), "user_id", "left") \
        .withColumnRenamed("user_type", "segment")
    return typed.groupBy("segment").agg(
        F.count(F.lit(1)).alias("users"), F.avg("sessions").alias("avg_sessions"),
        F.avg("total_minutes").alias("avg_total_minutes"),
        F.avg("avg_session_minutes").alias("avg_session_minutes"),
        F.avg("episodes").alias("avg_episodes"), F.avg("avg_completion").alias("avg_completion"),
        F.avg("active_days").alias("avg_active_days"))


def trending_episodes(sessions: DataFrame, episodes: DataFrame, as_of: str | dt.datetime,
                      hours: int = 24, min_interactions: int = 10, n: int = 20) -> DataFrame:
    """Top n recent episodes by interactions x mean completion x ln(listeners + 1)."""
    since = _ts(as_of) - F.make_dt_interval(F.lit(0), F.lit(hours))
    per_ep = sessions.where(F.col("session_start_time") >= since).groupBy("episode_id").agg(
        F.count(F.lit(1)).alias("interactions"), _users(),
        (F.avg(COMPLETION) / F.lit(100.0)).alias("avg_completion"),
        F.sum("session_duration_minutes").alias("total_minutes"))
    kept = per_ep.where(F.col("interactions") >= min_interactions)
    scored = kept.withColumn("trend_score", round_half_up(
        F.col("interactions") * F.col("avg_completion") * F.log(F.col("users") + F.lit(1.0)), 2))
    eps = episodes.select("episode_id", "episode_title", "podcast_title", "category")
    top = top_n(scored, [F.desc_nulls_last("trend_score"), F.asc("episode_id")], n)
    return top.join(eps, "episode_id", "left").select(
        "episode_id", "episode_title", "podcast_title", "category", "interactions", "users",
        "avg_completion", "total_minutes", "trend_score")


# --- per-row context and profiles ---------------------------------------------

def events_with_context(events: DataFrame) -> DataFrame:
    """Every event with its user's, episode's and platform's counts and means.

    Each key is aggregated on its own and joined back (NULL keys match NULL),
    instead of a window per key: a window would sort every row of a hot
    episode or platform inside one task, while the aggregates are combined
    map-side and the joins let adaptive execution split hot partitions.
    """
    base = events.select("event_id", "user_id", "episode_id", "platform", COMPLETION)
    u = events.groupBy(F.col("user_id").alias("_u")).agg(
        F.count(F.lit(1)).alias("user_event_count"), F.avg(COMPLETION).alias("user_avg_completion"))
    e = events.groupBy(F.col("episode_id").alias("_e")).agg(
        F.count(F.lit(1)).alias("episode_event_count"),
        F.avg(COMPLETION).alias("episode_avg_completion"))
    p = events.groupBy(F.col("platform").alias("_p")).agg(
        F.count(F.lit(1)).alias("platform_event_count"))
    out = (base.join(u, base["user_id"].eqNullSafe(u["_u"]), "left")
           .join(e, base["episode_id"].eqNullSafe(e["_e"]), "left")
           .join(p, base["platform"].eqNullSafe(p["_p"]), "left"))
    return out.select("event_id", "user_id", "episode_id", "platform", COMPLETION,
                      "user_event_count", "user_avg_completion", "episode_event_count",
                      "episode_avg_completion", "platform_event_count")


def user_engagement_summary(events: DataFrame) -> DataFrame:
    """Per user: events, variety, completion range, activity span and class."""
    per_user = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("episode_id").alias("unique_episodes"),
        F.count_distinct("platform").alias("platforms_used"),
        F.count_distinct("device_type").alias("devices_used"),
        _avg_completion(), F.min(COMPLETION).alias("min_completion"),
        F.max(COMPLETION).alias("max_completion"),
        F.min("event_timestamp").alias("first_activity"),
        F.max("event_timestamp").alias("last_activity"))
    return per_user.withColumn(
        "user_class", listener_class(F.col("total_events"), F.col("avg_completion")))


def platform_performance(events: DataFrame) -> DataFrame:
    """Per platform: events, users, episodes, completion mean and spread, >=80% events."""
    grouped = events.groupBy("platform").agg(
        F.count(F.lit(1)).alias("total_events"), _users("unique_users"),
        F.count_distinct("episode_id").alias("unique_episodes"), _avg_completion(),
        F.stddev_samp(COMPLETION).alias("stddev_completion"),
        F.count_if(F.col(COMPLETION) >= 80).alias("high_completion_events"))
    return grouped.withColumn("events_per_user", F.try_divide(
        F.col("total_events").cast("double"), F.col("unique_users").cast("double")))


# --- distinct counts and percentiles -----------------------------------------

def approx_daily_listeners(events: DataFrame, precision: int = 14) -> DataFrame:
    """Approximate distinct listeners per UTC day and episode.

    A HyperLogLog sketch grows with its listeners up to 2^precision registers,
    so the many days with few listeners of an episode take little memory.
    """
    rows = events.where(F.col("event_timestamp").isNotNull() & F.col("episode_id").isNotNull()
                        & F.col("user_id").isNotNull())
    return rows.groupBy(F.to_date("event_timestamp").alias("event_date"), "episode_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", precision)).alias("approx_listeners"))


def completion_percentiles(events: DataFrame) -> DataFrame:
    """Exact, linearly interpolated median and 95th percentile of completion per platform.

    Platforms are few and large, so the exact order statistics come from a
    sketch-bracketed second pass rather than a per-group value map.
    """
    return exact_percentiles(events, ["platform"], COMPLETION, [0.5, 0.95], ["p50", "p95"])


def approx_completion_percentiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of completion per episode (bounded memory)."""
    rows = events.where(F.col("episode_id").isNotNull() & F.col(COMPLETION).isNotNull())
    q = F.percentile_approx(COMPLETION, [0.5, 0.95], accuracy)
    out = rows.groupBy("episode_id").agg(q.alias("_q"))
    return out.select("episode_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
