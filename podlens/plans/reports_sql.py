"""Reference SQL (DuckDB dialect) for the listening reports.

Queries read the raw tables registered as views under their names; reports
on warehouse models reuse the warehouse lineage CTEs.
"""

from podlens.plans.warehouse_sql import exact_mean, round_half_up, with_warehouse

_AVG = "avg(completion_percentage) AS avg_completion"
_AS_OF = "TIMESTAMPTZ '2024-04-01 00:00:00+00'"


def _breakdown(dims, aggs, source="listening_events"):
    parts = [f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, {aggs} "
             f"FROM {source} GROUP BY {d}" for d in dims]
    return " UNION ALL ".join(parts)


EVENT_BREAKDOWN_SQL = _breakdown(["platform", "device_type", "event_type"],
                                 f"count(*) AS events, {_AVG}")

PLATFORM_USER_TYPE_TOP_SQL = f"""
SELECT platform, user_type, count(*) AS events, {_AVG}
FROM listening_events GROUP BY platform, user_type
ORDER BY events DESC, platform ASC NULLS FIRST, user_type ASC NULLS FIRST LIMIT 5"""

TOP_USERS_SQL = """
SELECT user_id, count(*) AS total_events, count(DISTINCT episode_id) AS unique_episodes,
       count(DISTINCT platform) AS platforms, count(DISTINCT device_type) AS devices,
       avg(completion_percentage) AS avg_completion, max(completion_percentage) AS max_completion,
       min(completion_percentage) AS min_completion
FROM listening_events WHERE user_id IS NOT NULL GROUP BY user_id
ORDER BY total_events DESC, user_id ASC LIMIT 10"""

_USER_NM = """
SELECT user_id, count(*) AS n, avg(completion_percentage) AS m
FROM listening_events WHERE user_id IS NOT NULL GROUP BY user_id"""

ENGAGEMENT_SEGMENTS_SQL = f"""
SELECT segment, count(*) AS users, avg(n) AS avg_events, avg(m) AS avg_completion FROM (
  SELECT n, m, CASE WHEN n >= 3 AND m >= 70 THEN 'High' WHEN n >= 2 AND m >= 50 THEN 'Medium'
                    WHEN n >= 1 AND m >= 30 THEN 'Low' ELSE 'Very Low' END AS segment
  FROM ({_USER_NM})) GROUP BY segment"""

_CLASS = """CASE WHEN n >= 4 AND coalesce(m >= 60, false) THEN 'Power'
     WHEN n >= 3 OR coalesce(m >= 70, false) THEN 'Active'
     WHEN n >= 2 OR coalesce(m >= 50, false) THEN 'Regular' ELSE 'Casual' END"""

CLASSIFY_USERS_SQL = f"""
SELECT user_class, count(*) AS users, avg(n) AS avg_events, avg(m) AS avg_completion FROM (
  SELECT n, m, {_CLASS} AS user_class FROM ({_USER_NM})) GROUP BY user_class"""

COMPLETION_BY_EVENT_TYPE_SQL = f"""
SELECT event_type, count(*) AS events, {_AVG}, min(completion_percentage) AS min_completion,
       max(completion_percentage) AS max_completion,
       stddev_samp(completion_percentage) AS stddev_completion
FROM listening_events GROUP BY event_type"""


def _usage(dim):
    return f"""
SELECT {dim}, count(DISTINCT user_id) AS users, count(*) AS events, {_AVG},
       CASE WHEN count(DISTINCT user_id) = 0 THEN NULL
            ELSE count(*) / count(DISTINCT user_id) END AS events_per_user,
       count(*) FILTER (WHERE completion_percentage >= 80) AS high_completion_events
FROM listening_events GROUP BY {dim}"""


USAGE_BY_PLATFORM_SQL = _usage("platform")
USAGE_BY_DEVICE_SQL = _usage("device_type")

POPULAR_EPISODES_SQL = f"""
SELECT episode_id, count(*) AS listens, count(DISTINCT user_id) AS listeners, {_AVG},
       count(*) FILTER (WHERE completion_percentage >= 90) AS full_listens
FROM listening_events WHERE episode_id IS NOT NULL GROUP BY episode_id
ORDER BY listens DESC, episode_id ASC LIMIT 10"""

CONTENT_DIVERSITY_SQL = """
SELECT user_id, events, unique_episodes, unique_episodes / events AS diversity FROM (
  SELECT user_id, count(*) AS events, count(DISTINCT episode_id) AS unique_episodes
  FROM listening_events WHERE user_id IS NOT NULL GROUP BY user_id)
WHERE events >= 2 ORDER BY diversity DESC, events DESC, user_id ASC LIMIT 10"""

DROPOFF_DISTRIBUTION_SQL = f"""
SELECT band, count(*) AS events, count(DISTINCT user_id) AS users, {_AVG} FROM (
  SELECT *, CASE WHEN completion_percentage < 10 THEN '0-10'
                 WHEN completion_percentage < 25 THEN '10-25'
                 WHEN completion_percentage < 50 THEN '25-50'
                 WHEN completion_percentage < 75 THEN '50-75'
                 WHEN completion_percentage < 90 THEN '75-90' ELSE '90-100' END AS band
  FROM listening_events) GROUP BY band"""

PLATFORM_SHARE_SQL = f"""
SELECT platform, events, users, avg_completion,
       events * 100.0 / sum(events) OVER () AS share_pct FROM (
  SELECT platform, count(*) AS events, count(DISTINCT user_id) AS users, {_AVG}
  FROM listening_events GROUP BY platform)"""

USER_TYPE_LEVELS_SQL = f"""
SELECT user_type, users, avg_completion,
       CASE WHEN avg_completion > 80 THEN 'high' WHEN avg_completion > 50 THEN 'medium'
            ELSE 'low' END AS level FROM (
  SELECT user_type, count(DISTINCT user_id) AS users, {_AVG}
  FROM listening_events GROUP BY user_type)"""

USER_TYPE_MIX_SQL = f"""
SELECT g.user_type, g.events, g.users, g.sessions, g.avg_completion, s.avg_session_minutes,
       {round_half_up('g.events * 100.0 / sum(g.events) OVER ()', 2)} AS share_pct
FROM (SELECT user_type, count(*) AS events, count(DISTINCT user_id) AS users,
             count(DISTINCT session_id) AS sessions, {_AVG}
      FROM listening_events GROUP BY user_type) g
LEFT JOIN (
  SELECT user_type, avg(minutes) AS avg_session_minutes FROM (
    SELECT user_type, session_id,
           (epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 60000000.0 AS minutes
    FROM listening_events WHERE session_id IS NOT NULL GROUP BY user_type, session_id)
  GROUP BY user_type) s ON g.user_type IS NOT DISTINCT FROM s.user_type"""

RECENT_ACTIVITY_SQL = _breakdown(
    ["platform", "user_type"],
    f"count(*) AS events, count(DISTINCT user_id) AS users, "
    f"count(DISTINCT session_id) AS sessions, {_AVG}",
    source=f"(SELECT * FROM listening_events WHERE event_timestamp >= {_AS_OF} - INTERVAL 1 HOUR)")

PLATFORM_ENGAGEMENT_SQL = with_warehouse(f"""
SELECT platform, count(*) AS events, {exact_mean('engagement_score', 1)} AS avg_engagement
FROM fct_listening_events GROUP BY platform""")

EVENT_MIX_SQL = with_warehouse(
    "SELECT event_type, count(*) AS events FROM fct_listening_events GROUP BY event_type")

TOP_SCORED_EPISODES_SQL = with_warehouse(f"""
SELECT d.podcast_title, d.episode_title, d.duration_category,
       {exact_mean('f.engagement_score', 1)} AS avg_engagement, count(*) AS events
FROM fct_listening_events f JOIN dim_episodes d ON f.episode_id = d.episode_id
GROUP BY d.podcast_title, d.episode_title, d.duration_category
ORDER BY avg_engagement DESC NULLS LAST, events DESC, podcast_title ASC NULLS FIRST,
         episode_title ASC NULLS FIRST, duration_category ASC NULLS FIRST LIMIT 10""")

DAILY_PODCAST_METRICS_SQL = with_warehouse("""
SELECT CAST(event_timestamp AS DATE) AS metric_date, podcast_id, count(*) AS total_events,
       count(DISTINCT user_id) AS unique_listeners, avg(completion_fraction) AS avg_completion_rate,
       avg(engagement_score) AS avg_engagement_score,
       sum(episode_duration_seconds * completion_fraction / 60.0) AS listening_minutes
FROM fct_listening_events WHERE podcast_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY 1, 2""")

EPISODE_METRICS_CTE = """
episode_metrics AS (
  SELECT episode_id, count(*) FILTER (WHERE event_type = 'download') AS downloads,
         avg(completion_fraction) AS avg_completion_rate,
         avg(engagement_score) / 100.0 AS avg_engagement
  FROM fct_listening_events WHERE episode_id IS NOT NULL GROUP BY episode_id
)"""

EPISODE_METRICS_SQL = with_warehouse(", " + EPISODE_METRICS_CTE + " SELECT * FROM episode_metrics")

EVENT_MINUTES_CTE = """
latest_events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingestion_timestamp DESC) AS rn
    FROM listening_events WHERE event_id IS NOT NULL) WHERE rn = 1
),
episode_durations AS (
  SELECT episode_id, duration_seconds FROM (
    SELECT episode_id, duration_seconds,
           row_number() OVER (PARTITION BY episode_id ORDER BY ingestion_timestamp DESC) AS rn
    FROM rss_episodes WHERE episode_id IS NOT NULL) WHERE rn = 1
),
event_minutes AS (
  SELECT e.*, CAST(coalesce(d.duration_seconds, 0) AS DOUBLE)
              * coalesce(e.completion_percentage, 0) / 100.0 / 60.0 AS minutes
  FROM latest_events e LEFT JOIN episode_durations d ON e.episode_id = d.episode_id
)"""

DAILY_USER_ENGAGEMENT_SQL = f"""WITH {EVENT_MINUTES_CTE}
SELECT tenant_id, user_id, CAST(event_timestamp AS DATE) AS activity_date,
       sum(minutes) AS total_minutes, count(DISTINCT session_id) AS sessions,
       count(DISTINCT episode_id) AS episodes, {_AVG}
FROM event_minutes WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY 1, 2, 3"""

LISTENING_SESSIONS_CTE = f"""{EVENT_MINUTES_CTE},
listening_sessions AS (
  SELECT session_id, episode_id,
         arg_min_null(struct_pack(t := tenant_id, u := user_id), event_timestamp).t AS tenant_id,
         arg_min_null(struct_pack(t := tenant_id, u := user_id), event_timestamp).u AS user_id,
         min(event_timestamp) AS session_start_time, sum(minutes) AS session_duration_minutes,
         max(completion_percentage) AS completion_percentage
  FROM event_minutes
  WHERE session_id IS NOT NULL AND episode_id IS NOT NULL AND event_timestamp IS NOT NULL
  GROUP BY session_id, episode_id
)"""

LISTENING_SESSIONS_SQL = f"WITH {LISTENING_SESSIONS_CTE} SELECT * FROM listening_sessions"

SEGMENT_ENGAGEMENT_SQL = f"""WITH {LISTENING_SESSIONS_CTE},
user_types AS (
  SELECT user_id, arg_min(user_type, (-n, user_type)) AS user_type FROM (
    SELECT user_id, user_type, count(*) AS n FROM listening_events
    WHERE user_id IS NOT NULL AND user_type IS NOT NULL GROUP BY 1, 2) GROUP BY user_id
),
per_user AS (
  SELECT user_id, count(*) AS sessions, sum(session_duration_minutes) AS total_minutes,
         avg(session_duration_minutes) AS avg_session_minutes,
         count(DISTINCT episode_id) AS episodes, avg(completion_percentage) AS avg_completion,
         count(DISTINCT CAST(session_start_time AS DATE)) AS active_days
  FROM listening_sessions
  WHERE tenant_id = (SELECT min(tenant_id) FROM listening_sessions)
    AND session_start_time >= {_AS_OF} - INTERVAL 30 DAY
  GROUP BY user_id
)
SELECT t.user_type AS segment, count(*) AS users, avg(sessions) AS avg_sessions,
       avg(total_minutes) AS avg_total_minutes, avg(avg_session_minutes) AS avg_session_minutes,
       avg(episodes) AS avg_episodes, avg(avg_completion) AS avg_completion,
       avg(active_days) AS avg_active_days
FROM per_user p LEFT JOIN user_types t ON p.user_id = t.user_id GROUP BY t.user_type"""

TRENDING_EPISODES_SQL = with_warehouse(f"""
, {LISTENING_SESSIONS_CTE.strip()}
SELECT x.episode_id, d.episode_title, d.podcast_title, d.category, x.interactions, x.users,
       x.avg_completion, x.total_minutes, x.trend_score FROM (
  SELECT *, {round_half_up('interactions * avg_completion * ln(users + 1)', 2)} AS trend_score FROM (
    SELECT episode_id, count(*) AS interactions, count(DISTINCT user_id) AS users,
           avg(completion_percentage) / 100.0 AS avg_completion,
           sum(session_duration_minutes) AS total_minutes
    FROM listening_sessions WHERE session_start_time >= {_AS_OF} - INTERVAL 24 HOUR
    GROUP BY episode_id) WHERE interactions >= 10
  ORDER BY trend_score DESC NULLS LAST, episode_id ASC LIMIT 20) x
LEFT JOIN dim_episodes d ON x.episode_id = d.episode_id""")

EVENTS_WITH_CONTEXT_SQL = """
SELECT event_id, user_id, episode_id, platform, completion_percentage,
       count(*) OVER (PARTITION BY user_id) AS user_event_count,
       avg(completion_percentage) OVER (PARTITION BY user_id) AS user_avg_completion,
       count(*) OVER (PARTITION BY episode_id) AS episode_event_count,
       avg(completion_percentage) OVER (PARTITION BY episode_id) AS episode_avg_completion,
       count(*) OVER (PARTITION BY platform) AS platform_event_count
FROM listening_events"""

USER_ENGAGEMENT_SUMMARY_SQL = f"""
SELECT user_id, n AS total_events, unique_episodes, platforms_used, devices_used, m AS avg_completion,
       min_completion, max_completion, first_activity, last_activity, {_CLASS} AS user_class FROM (
  SELECT user_id, count(*) AS n, count(DISTINCT episode_id) AS unique_episodes,
         count(DISTINCT platform) AS platforms_used, count(DISTINCT device_type) AS devices_used,
         avg(completion_percentage) AS m, min(completion_percentage) AS min_completion,
         max(completion_percentage) AS max_completion, min(event_timestamp) AS first_activity,
         max(event_timestamp) AS last_activity
  FROM listening_events WHERE user_id IS NOT NULL GROUP BY user_id)"""

PLATFORM_PERFORMANCE_SQL = f"""
SELECT platform, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT episode_id) AS unique_episodes, {_AVG},
       stddev_samp(completion_percentage) AS stddev_completion,
       count(*) FILTER (WHERE completion_percentage >= 80) AS high_completion_events,
       CASE WHEN count(DISTINCT user_id) = 0 THEN NULL
            ELSE count(*) / count(DISTINCT user_id) END AS events_per_user
FROM listening_events GROUP BY platform"""

COMPLETION_PERCENTILES_SQL = """
SELECT platform, count(*) AS n, quantile_cont(completion_percentage, 0.5) AS p50,
       quantile_cont(completion_percentage, 0.95) AS p95
FROM listening_events WHERE completion_percentage IS NOT NULL GROUP BY platform"""
