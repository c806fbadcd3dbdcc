"""Catalogue, KPI and data-quality jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from podlens.jobs import AS_OF
from podlens.jobs.warehouse import models
from podlens.plans import catalog as ca
from podlens.plans import reports as rp
from podlens.session import run_dir
from podlens.sources.tables import Sources

# Search text of the episode search report.
SEARCH_TEXT = "great"


def warehouse_kpis(spark, source_dir):
    m = models(spark, source_dir)
    return ca.warehouse_kpis(m["dim_podcast"], m["dim_episodes"], m["fct_listening_events"])


def system_kpis(spark, source_dir):
    src = Sources(spark, source_dir)
    return ca.system_kpis(src.rss_feeds, src.listening_events, src.social_mentions, AS_OF)


def activity_span(spark, source_dir):
    src = Sources(spark, source_dir)
    return ca.activity_span(src.listening_events, src.social_mentions)


def feed_catalog(spark, source_dir):
    return ca.feed_catalog(Sources(spark, source_dir).rss_feeds)


def list_podcasts(spark, source_dir):
    return ca.list_podcasts(models(spark, source_dir)["podcast_performance"], limit=20, offset=0)


def podcast_activity(spark, source_dir):
    return ca.podcast_activity(models(spark, source_dir)["dim_episodes"], AS_OF)


def ingestion_summary(spark, source_dir):
    return ca.ingestion_summary(Sources(spark, source_dir).rss_feeds, AS_OF)


def tenant_kpis(spark, source_dir):
    return ca.tenant_kpis(Sources(spark, source_dir).listening_events, AS_OF)


def podcast_downloads(spark, source_dir):
    m = models(spark, source_dir)
    metrics = rp.episode_metrics(m["fct_listening_events"])
    return ca.podcast_downloads(m["dim_episodes"], metrics, AS_OF)


def monthly_podcast_rollup(spark, source_dir):
    """Build the monthly rollup and store it partitioned by month."""
    m = models(spark, source_dir)
    rollup = ca.monthly_podcast_rollup(m["dim_episodes"], rp.episode_metrics(m["fct_listening_events"]))
    path = run_dir(spark, "monthly_podcast_rollup")
    rollup.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(path)
    stored = spark.read.parquet(path)
    return stored.select("podcast_id", "month", "episodes", "downloads", "avg_duration_minutes")


def search_episodes(spark, source_dir):
    return ca.search_episodes(models(spark, source_dir)["dim_episodes"], SEARCH_TEXT, AS_OF)


def table_counts(spark, source_dir):
    src = Sources(spark, source_dir)
    m = models(spark, source_dir)
    tables = [
        ("bronze", "rss_feeds", src.rss_feeds),
        ("bronze", "rss_episodes", src.rss_episodes),
        ("bronze", "listening_events", src.listening_events),
        ("bronze", "social_mentions", src.social_mentions),
        ("silver", "stage_podcasts", m["stage_podcasts"]),
        ("silver", "stage_episodes", m["stage_episodes"]),
        ("silver", "stage_events", m["stage_events"]),
        ("gold", "dim_podcast_current", m["dim_podcast"]),
        ("gold", "dim_episodes", m["dim_episodes"]),
        ("gold", "fct_listening_events", m["fct_listening_events"]),
        ("gold", "podcast_performance", m["podcast_performance"]),
    ]
    return ca.table_counts(tables)


def source_freshness(spark, source_dir):
    src = Sources(spark, source_dir)
    return ca.source_freshness({
        "rss_feeds": (src.rss_feeds, "ingestion_timestamp"),
        "rss_episodes": (src.rss_episodes, "ingestion_timestamp"),
        "listening_events": (src.listening_events, "ingestion_timestamp"),
        "social_mentions": (src.social_mentions, "mention_timestamp"),
    }, AS_OF)


def quality_report(spark, source_dir):
    src = Sources(spark, source_dir)
    return ca.quality_report({"rss_feeds": src.rss_feeds, "rss_episodes": src.rss_episodes,
                              "listening_events": src.listening_events})


def warehouse_data_tests(spark, source_dir):
    """Failing-row counts of the 46 warehouse tests, as one plan over the models.

    All tests form a single union, so Spark plans each model once and reuses
    its shuffles across the tests that read it.  ``build_warehouse`` runs the
    same tests on the tables it writes.
    """
    src = Sources(spark, source_dir)
    raw = {"rss_feeds": src.rss_feeds, "rss_episodes": src.rss_episodes,
           "listening_events": src.listening_events}
    return ca.warehouse_data_tests(raw, models(spark, source_dir))


def tenant_scoped_events(spark, source_dir):
    """Events of the two smallest tenant ids (a non-administrator caller)."""
    src = Sources(spark, source_dir)
    callers = src.tenants.select("tenant_id").orderBy("tenant_id").limit(2)
    return ca.tenant_scoped_events(src.listening_events, callers, admin=False)
