"""Listening report jobs over the raw events and the warehouse models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podlens.jobs import AS_OF
from podlens.jobs.warehouse import models
from podlens.operators import tables
from podlens.plans import reports as rp
from podlens.sources.tables import Sources


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).listening_events


def event_breakdown(spark, source_dir):
    return rp.event_breakdown(_events(spark, source_dir))


def platform_user_type_top(spark, source_dir):
    return rp.platform_user_type_top(_events(spark, source_dir))


def top_users(spark, source_dir):
    return rp.top_users(_events(spark, source_dir))


def engagement_segments(spark, source_dir):
    return rp.engagement_segments(_events(spark, source_dir))


def classify_users(spark, source_dir):
    return rp.classify_users(_events(spark, source_dir))


def completion_by_event_type(spark, source_dir):
    return rp.completion_by_event_type(_events(spark, source_dir))


def usage_by_platform(spark, source_dir):
    return rp.usage_by(_events(spark, source_dir), "platform")


def usage_by_device(spark, source_dir):
    return rp.usage_by(_events(spark, source_dir), "device_type")


def popular_episodes(spark, source_dir):
    return rp.popular_episodes(_events(spark, source_dir))


def content_diversity(spark, source_dir):
    return rp.content_diversity(_events(spark, source_dir))


def dropoff_distribution(spark, source_dir):
    return rp.dropoff_distribution(_events(spark, source_dir))


def platform_share(spark, source_dir):
    return rp.platform_share(_events(spark, source_dir))


def user_type_levels(spark, source_dir):
    return rp.user_type_levels(_events(spark, source_dir))


def user_type_mix(spark, source_dir):
    return rp.user_type_mix(_events(spark, source_dir))


def recent_activity(spark, source_dir):
    return rp.recent_activity(_events(spark, source_dir), AS_OF)


def platform_engagement(spark, source_dir):
    return rp.platform_engagement(models(spark, source_dir)["fct_listening_events"])


def event_mix(spark, source_dir):
    return rp.event_mix(models(spark, source_dir)["fct_listening_events"])


def top_scored_episodes(spark, source_dir):
    m = models(spark, source_dir)
    return rp.top_scored_episodes(m["fct_listening_events"], m["dim_episodes"])


def daily_podcast_metrics(spark, source_dir):
    return tables.store(rp.daily_podcast_metrics(models(spark, source_dir)["fct_listening_events"]), "daily_podcast_metrics", ["metric_date"])


def episode_metrics(spark, source_dir):
    return rp.episode_metrics(models(spark, source_dir)["fct_listening_events"])


def daily_user_engagement(spark, source_dir):
    src = Sources(spark, source_dir)
    return tables.store(rp.daily_user_engagement(src.listening_events, src.rss_episodes), "daily_user_engagement",
                        ["activity_date"], ["tenant_id", "user_id"])


def listening_sessions(spark, source_dir):
    src = Sources(spark, source_dir)
    return rp.listening_sessions(src.listening_events, src.rss_episodes)


def segment_engagement(spark, source_dir):
    src = Sources(spark, source_dir)
    sessions = rp.listening_sessions(src.listening_events, src.rss_episodes)
    return rp.segment_engagement(sessions, src.listening_events, AS_OF)


def trending_episodes(spark, source_dir):
    src = Sources(spark, source_dir)
    sessions = rp.listening_sessions(src.listening_events, src.rss_episodes)
    return rp.trending_episodes(sessions, models(spark, source_dir)["dim_episodes"], AS_OF)


def events_with_context(spark, source_dir):
    return rp.events_with_context(_events(spark, source_dir))


def user_engagement_summary(spark, source_dir):
    return rp.user_engagement_summary(_events(spark, source_dir))


def platform_performance(spark, source_dir):
    return rp.platform_performance(_events(spark, source_dir))


def approx_daily_listeners(spark, source_dir):
    return rp.approx_daily_listeners(_events(spark, source_dir))


def completion_percentiles(spark, source_dir):
    return rp.completion_percentiles(_events(spark, source_dir))


def approx_completion_percentiles(spark, source_dir):
    return rp.approx_completion_percentiles(_events(spark, source_dir))
