"""Reference SQL (DuckDB dialect) for catalogue, KPI and quality reports."""

from podlens.plans.reports_sql import EPISODE_METRICS_CTE
from podlens.plans.warehouse_sql import exact_mean, with_warehouse

_AS_OF = "TIMESTAMPTZ '2024-04-01 00:00:00+00'"
_FEEDS = """(SELECT * FROM (
   SELECT *, row_number() OVER (PARTITION BY feed_url ORDER BY ingestion_timestamp DESC) AS rn
   FROM rss_feeds) WHERE rn = 1)"""

WAREHOUSE_KPIS_SQL = with_warehouse(f"""
SELECT (SELECT count(*) FROM dim_podcast) AS podcasts, (SELECT count(*) FROM dim_episodes) AS episodes,
       count(*) AS events, {exact_mean('engagement_score', 1)} AS avg_engagement
FROM fct_listening_events""")

SYSTEM_KPIS_SQL = f"""
SELECT f.feeds, f.titles, e.events, e.users, e.avg_completion, e.platforms, m.mentions,
       m.avg_sentiment, m.social_platforms, e.events_last_hour
FROM (SELECT count(DISTINCT feed_url) AS feeds, count(DISTINCT title) AS titles FROM rss_feeds) f,
     (SELECT count(*) AS events, count(DISTINCT user_id) AS users,
             avg(completion_percentage) AS avg_completion, count(DISTINCT platform) AS platforms,
             count(*) FILTER (WHERE event_timestamp >= {_AS_OF} - INTERVAL 1 HOUR) AS events_last_hour
      FROM listening_events) e,
     (SELECT count(*) AS mentions, avg(sentiment_score) AS avg_sentiment,
             count(DISTINCT platform) AS social_platforms FROM social_mentions) m"""

ACTIVITY_SPAN_SQL = """
SELECT 'listening_events' AS source, count(*) AS records, min(event_timestamp) AS earliest,
       max(event_timestamp) AS latest FROM listening_events
UNION ALL
SELECT 'social_mentions', count(*), min(mention_timestamp), max(mention_timestamp)
FROM social_mentions"""

FEED_CATALOG_SQL = f"""
SELECT coalesce(nullif(regexp_extract(raw_content, '<category>([^<]+)</category>', 1), ''),
                'General') AS category,
       count(*) AS feeds, avg(episode_count) AS avg_episodes, max(episode_count) AS max_episodes
FROM {_FEEDS} GROUP BY 1"""

LIST_PODCASTS_SQL = with_warehouse("""
SELECT podcast_id, podcast_title, category, total_episodes, total_listening_events,
       unique_listeners, avg_completion_rate, avg_engagement_score
FROM podcast_performance ORDER BY total_listening_events DESC, podcast_id LIMIT 20 OFFSET 0""")

PODCAST_ACTIVITY_SQL = with_warehouse("""
SELECT podcast_id, count(*) AS episodes, avg(length(episode_description)) AS avg_description_length,
       min(published_date) AS first_published, max(published_date) AS last_published
FROM dim_episodes
WHERE published_date >= DATE '2024-04-01' - INTERVAL 30 DAY AND published_date < DATE '2024-04-01'
GROUP BY podcast_id""")

INGESTION_SUMMARY_SQL = f"""
SELECT count(DISTINCT feed_url) AS feeds, sum(episode_count) AS total_episodes
FROM rss_feeds WHERE ingestion_timestamp >= {_AS_OF} - INTERVAL 1 HOUR"""

TENANT_KPIS_SQL = f"""
SELECT tenant_id, count(*) AS events, count(DISTINCT user_id) AS users,
       avg(completion_percentage) AS avg_completion
FROM listening_events WHERE event_timestamp >= {_AS_OF} - INTERVAL 30 DAY GROUP BY tenant_id"""

PODCAST_DOWNLOADS_SQL = with_warehouse(f""", {EPISODE_METRICS_CTE.strip()}
SELECT d.podcast_id, count(*) AS episodes, CAST(coalesce(sum(m.downloads), 0) AS BIGINT) AS downloads,
       avg(m.avg_completion_rate) AS avg_completion, max(d.published_date) AS latest_episode,
       count(*) FILTER (WHERE d.published_date >= DATE '2024-04-01' - INTERVAL 30 DAY)
         AS recent_episodes
FROM dim_episodes d LEFT JOIN episode_metrics m ON d.episode_id = m.episode_id
WHERE d.podcast_id IS NOT NULL GROUP BY d.podcast_id
ORDER BY downloads DESC, podcast_id LIMIT 100""")

MONTHLY_PODCAST_ROLLUP_SQL = with_warehouse(f""", {EPISODE_METRICS_CTE.strip()}
SELECT d.podcast_id, CAST(date_trunc('month', d.published_date) AS DATE) AS month,
       count(*) AS episodes, CAST(coalesce(sum(m.downloads), 0) AS BIGINT) AS downloads,
       avg(d.duration_minutes) AS avg_duration_minutes
FROM dim_episodes d LEFT JOIN episode_metrics m ON d.episode_id = m.episode_id
WHERE d.podcast_id IS NOT NULL GROUP BY 1, 2""")

SEARCH_EPISODES_SQL = with_warehouse("""
SELECT episode_id, episode_title, podcast_title, published_date FROM dim_episodes
WHERE contains(episode_title, 'great') AND published_date >= DATE '2024-04-01' - INTERVAL 30 DAY
ORDER BY published_date DESC, episode_id LIMIT 100""")

TABLE_COUNTS_SQL = with_warehouse("""
, counts AS (
  SELECT 'bronze' AS layer, 'rss_feeds' AS table_name, (SELECT count(*) FROM rss_feeds) AS row_count
  UNION ALL SELECT 'bronze', 'rss_episodes', (SELECT count(*) FROM rss_episodes)
  UNION ALL SELECT 'bronze', 'listening_events', (SELECT count(*) FROM listening_events)
  UNION ALL SELECT 'bronze', 'social_mentions', (SELECT count(*) FROM social_mentions)
  UNION ALL SELECT 'silver', 'stage_podcasts', (SELECT count(*) FROM stage_podcasts)
  UNION ALL SELECT 'silver', 'stage_episodes', (SELECT count(*) FROM stage_episodes)
  UNION ALL SELECT 'silver', 'stage_events', (SELECT count(*) FROM stage_events)
  UNION ALL SELECT 'gold', 'dim_podcast_current', (SELECT count(*) FROM dim_podcast)
  UNION ALL SELECT 'gold', 'dim_episodes', (SELECT count(*) FROM dim_episodes)
  UNION ALL SELECT 'gold', 'fct_listening_events', (SELECT count(*) FROM fct_listening_events)
  UNION ALL SELECT 'gold', 'podcast_performance', (SELECT count(*) FROM podcast_performance))
SELECT * FROM counts UNION ALL SELECT 'all', 'total', CAST(sum(row_count) AS BIGINT) FROM counts""")


def _fresh(name, table, ts, warn, error):
    age = f"(epoch_us({_AS_OF}) - epoch_us(max({ts}))) / 3600000000.0"
    return (f"SELECT '{name}' AS source, max({ts}) AS newest, {age} AS age_hours, "
            f"CASE WHEN max({ts}) IS NULL THEN 'error' WHEN {age} > {error} THEN 'error' "
            f"WHEN {age} > {warn} THEN 'warn' ELSE 'pass' END AS status FROM {table}")


SOURCE_FRESHNESS_SQL = " UNION ALL ".join([
    _fresh("rss_feeds", "rss_feeds", "ingestion_timestamp", 6, 12),
    _fresh("rss_episodes", "rss_episodes", "ingestion_timestamp", 6, 12),
    _fresh("listening_events", "listening_events", "ingestion_timestamp", 1, 6),
    _fresh("social_mentions", "social_mentions", "mention_timestamp", 6, 12),
])

_COLUMNS = {
    "rss_feeds": ["feed_url", "title", "description", "published_date", "raw_content",
                  "ingestion_timestamp", "source_type", "podcast_title", "episode_count"],
    "rss_episodes": ["episode_id", "feed_url", "title", "description", "duration_seconds",
                     "published_date", "episode_number", "audio_url", "ingestion_timestamp",
                     "source_type"],
    "listening_events": ["event_id", "user_id", "episode_id", "session_id", "event_type",
                         "event_timestamp", "position_seconds", "completion_percentage",
                         "platform", "device_type", "location_country", "user_type", "tenant_id",
                         "app_version", "skip_count", "rewind_count", "fast_forward_count",
                         "pause_count", "ingestion_timestamp"],
}

QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_fraction, "
    f"(count(*) FILTER (WHERE {c} IS NULL) / count(*) <= 0.05 AND count(*) >= 100) AS passes "
    f"FROM {t}" for t, cols in _COLUMNS.items() for c in cols)

TENANT_SCOPED_EVENTS_SQL = """
SELECT * FROM listening_events
WHERE tenant_id IN (SELECT tenant_id FROM tenants ORDER BY tenant_id LIMIT 2)"""


def _checks():
    ev = "('play', 'pause', 'skip', 'complete', 'download')"
    spec = [
        ("rss_feeds", "rss_feeds", [("nn", "feed_url"), ("u", "feed_url"), ("nn", "published_date"),
                                    ("nn", "ingestion_timestamp")]),
        ("rss_episodes", "rss_episodes", [("nn", "episode_id"), ("u", "episode_id"),
                                          ("nn", "feed_url"), ("nn", "published_date"),
                                          ("nn", "ingestion_timestamp"),
                                          ("b", "duration_seconds", 1, 36000)]),
        ("listening_events", "listening_events", [
            ("nn", "event_id"), ("u", "event_id"), ("nn", "user_id"), ("nn", "episode_id"),
            ("nn", "ingestion_timestamp"), ("a", "event_type", ev),
            ("b", "completion_percentage", 0, 100)]),
        ("stage_episodes", "stage_episodes", [
            ("nn", "episode_key"), ("u", "episode_key"), ("nn", "episode_id"), ("u", "episode_id"),
            ("nn", "podcast_id"), ("b", "duration_seconds", 1, 36000)]),
        ("stage_events", "stage_events", [
            ("nn", "event_id"), ("u", "event_id"), ("nn", "episode_id"), ("a", "event_type", ev),
            ("b", "completion_fraction", 0, 1)]),
        ("dim_episodes", "dim_episodes", [
            ("nn", "episode_key"), ("u", "episode_key"), ("nn", "episode_id"), ("u", "episode_id"),
            ("nn", "podcast_id"), ("r", "podcast_id", "dim_podcast", "podcast_id"),
            ("a", "duration_category", "('short', 'medium', 'long')")]),
        ("fct_listening_events", "fct_listening_events", [
            ("nn", "event_id"), ("u", "event_id"),
            ("r", "episode_key", "dim_episodes", "episode_key"),
            ("r", "podcast_id", "dim_podcast", "podcast_id"), ("a", "event_type", ev),
            ("b", "engagement_score", 0, 100)]),
        ("podcast_performance", "podcast_performance", [
            ("nn", "podcast_id"), ("u", "podcast_id"), ("r", "podcast_id", "dim_podcast", "podcast_id"),
            ("b", "avg_engagement_score", 0, 100), ("b", "avg_completion_rate", 0, 1)]),
    ]
    out = []
    for name, rel, checks in spec:
        for ch in checks:
            kind, col = ch[0], ch[1]
            if kind == "nn":
                out.append(f"SELECT 'not_null:{name}.{col}' AS test, count(*) FILTER "
                           f"(WHERE {col} IS NULL) AS failing_rows FROM {rel}")
            elif kind == "u":
                out.append(f"SELECT 'unique:{name}.{col}', coalesce(sum(n), 0) FROM (SELECT count(*) "
                           f"AS n FROM {rel} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1)")
            elif kind == "a":
                out.append(f"SELECT 'accepted_values:{name}.{col}', count(*) FILTER (WHERE {col} "
                           f"IS NOT NULL AND {col} NOT IN {ch[2]}) FROM {rel}")
            elif kind == "b":
                out.append(f"SELECT 'between:{name}.{col}', count(*) FILTER (WHERE {col} IS NOT NULL "
                           f"AND NOT ({col} BETWEEN {ch[2]} AND {ch[3]})) FROM {rel}")
            else:
                out.append(f"SELECT 'relationships:{name}.{col}', count(*) FROM {rel} c WHERE "
                           f"c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {ch[2]} p "
                           f"WHERE p.{ch[3]} = c.{col})")
    return "\nUNION ALL ".join(out)


WAREHOUSE_DATA_TESTS_SQL = with_warehouse(
    "SELECT test, CAST(failing_rows AS BIGINT) AS failing_rows FROM (" + _checks() + ")")

LAND_LISTENING_EVENTS_SQL = """
SELECT *, CAST(event_timestamp AS DATE) AS event_date FROM listening_events"""

APPEND_SOCIAL_MENTIONS_SQL = "SELECT * FROM social_mentions"

APPLY_RETENTION_SQL = """
SELECT *, CAST(event_timestamp AS DATE) AS event_date FROM listening_events
WHERE CAST(event_timestamp AS DATE) >= DATE '2024-03-02' OR event_timestamp IS NULL"""
