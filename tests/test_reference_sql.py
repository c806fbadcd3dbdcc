"""Every query that has reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from podlens.jobs import catalog, history, listening, ml, oplogs, reports, social, streams, warehouse
from podlens.models import features_sql
from podlens.plans import catalog_sql, listening_sql, oplogs_sql, reports_sql, social_sql, warehouse_sql
from tests.oracle import compare, duck



def decrypt_columns(spark, folder):
    return oplogs.decrypt_columns_job(spark, folder, "fedcba9876543210")  # a key made up for this test


CASES = [
    (warehouse.stage_podcasts, warehouse_sql.STAGE_PODCASTS_SQL),
    (warehouse.stage_episodes, warehouse_sql.STAGE_EPISODES_SQL),
    (warehouse.stage_events, warehouse_sql.STAGE_EVENTS_SQL),
    (warehouse.dim_podcast_current, warehouse_sql.DIM_PODCAST_CURRENT_SQL),
    (warehouse.dim_episodes, warehouse_sql.DIM_EPISODES_SQL),
    (warehouse.fct_listening_events, warehouse_sql.FCT_LISTENING_EVENTS_SQL),
    (warehouse.podcast_performance, warehouse_sql.PODCAST_PERFORMANCE_SQL),
    (warehouse.build_warehouse, warehouse_sql.PODCAST_PERFORMANCE_SQL),
    (history.podcast_history_scd2, warehouse_sql.PODCAST_HISTORY_SCD2_SQL),
    (history.podcast_snapshot, warehouse_sql.PODCAST_SNAPSHOT_SQL),
    (history.apply_retention, catalog_sql.APPLY_RETENTION_SQL),
]
for name in ["event_breakdown", "platform_user_type_top", "top_users", "engagement_segments",
             "classify_users", "completion_by_event_type", "usage_by_platform", "usage_by_device",
             "popular_episodes", "content_diversity", "dropoff_distribution", "platform_share",
             "user_type_levels", "user_type_mix", "recent_activity", "platform_engagement",
             "event_mix", "top_scored_episodes", "daily_podcast_metrics", "episode_metrics",
             "daily_user_engagement", "listening_sessions", "segment_engagement",
             "trending_episodes", "events_with_context", "user_engagement_summary",
             "platform_performance", "completion_percentiles"]:
    CASES.append((getattr(reports, name), getattr(reports_sql, name.upper() + "_SQL")))
for name in ["sentiment_overview", "sentiment_bands", "sentiment_by_platform",
             "sentiment_by_podcast", "extreme_mentions", "influence_tiers", "top_reach_mentions",
             "reach_by_sentiment", "daily_sentiment", "hourly_sentiment", "podcast_social_reach",
             "sentiment_by_catalog_size", "podcast_social_profile", "social_sentiment_by_platform",
             "mention_trends_by_platform", "top_mentioned_podcasts", "trending_topics"]:
    CASES.append((getattr(social, name), getattr(social_sql, name.upper() + "_SQL")))
for name in ["warehouse_kpis", "system_kpis", "activity_span", "feed_catalog", "list_podcasts",
             "podcast_activity", "ingestion_summary", "tenant_kpis", "podcast_downloads",
             "monthly_podcast_rollup", "search_episodes", "table_counts", "source_freshness",
             "quality_report", "warehouse_data_tests", "tenant_scoped_events"]:
    CASES.append((getattr(catalog, name), getattr(catalog_sql, name.upper() + "_SQL")))
for name in ["audit_severity", "failed_auth_blocks", "rate_limit_breaches", "tenant_usage",
             "quota_utilization", "query_log_report", "query_log_top", "query_log_flags",
             "latency_report", "metric_regressions"]:
    CASES.append((getattr(oplogs, name), getattr(oplogs_sql, name.upper() + "_SQL")))

CASES += [(oplogs.blocked_address_events, oplogs_sql.BLOCKED_ADDRESS_EVENTS_SQL),
          (decrypt_columns, oplogs_sql.DECRYPT_COLUMNS_SQL)]

for name in ["user_feature_table", "standardized_user_features", "churn_risk",
             "user_preferences", "episode_temporal_features", "episode_text_features",
             "lexicon_sentiment", "heuristic_forecast", "episode_history_features",
             "interaction_matrix", "popular_fallback"]:
    CASES.append((getattr(ml, name), getattr(features_sql, name.upper() + "_SQL")))
for name in ["podcast_audience_overlap", "podcast_listening_anomalies", "listener_retention_cohorts", "episode_dropoff_curve",
             "refresh_dashboard_metrics", "category_listening_history", "mention_listening_impact"]:
    CASES.append((getattr(listening, name), getattr(listening_sql, name.upper() + "_SQL")))
CASES.append((streams.parse_event_stream, features_sql.PARSE_EVENT_STREAM_SQL))

IDS = [f"{job.__module__.rsplit('.', 1)[-1]}.{job.__name__}" for job, _ in CASES]


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck(odd)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf001, duck_sf001, job, sql):
    ok, message = compare(job(spark, sf001), sql, sf001, duck_sf001)
    assert ok, message


# Queries whose row set depends on which of two differing copies of one event
# (same id, same load time) is kept; the dirty tables contain such pairs.
TIE_DEPENDENT_ROWS = {"listening_sessions", "segment_engagement", "trending_episodes",
                      "daily_user_engagement", "daily_podcast_metrics", "interaction_matrix"}


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_dirty_tables_give_the_reference_shape(spark, odd, duck_odd, job, sql):
    """On tables with NULLs, repeats and conflicting repeated keys the query runs and
    returns the reference's columns and row count (which of two differing copies
    wins a tie is left open, so values are compared on sf0.01 only)."""
    result = job(spark, odd)
    expected = duck_odd.execute(sql).df()
    assert result.columns == list(expected.columns)
    if job.__name__ not in TIE_DEPENDENT_ROWS:
        assert result.count() == len(expected)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_plans_have_no_cartesian_products(spark, sf0001, job, sql):
    """No query pairs every row with every row: no cartesian or nested-loop joins."""
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
