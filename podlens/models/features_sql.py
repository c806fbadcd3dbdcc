"""Reference SQL (DuckDB dialect) for the deterministic feature tables and rules."""

from podlens.plans.reports_sql import EPISODE_METRICS_CTE
from podlens.plans.warehouse_sql import with_warehouse

_FEATURES = ("listening_frequency", "sessions_per_day", "avg_session_duration",
             "avg_completion_rate", "skip_rate", "content_diversity", "episode_exploration",
             "genre_diversity", "avg_episode_duration", "duration_consistency",
             "short_episode_preference", "long_episode_preference", "platform_diversity",
             "primary_platform_loyalty", "morning_listening", "evening_listening",
             "weekend_listening")

USER_FEATURES_CTE = f"""
, ev AS (
  SELECT e.user_id, e.episode_id, e.platform, e.event_timestamp,
         e.completion_percentage / 100.0 AS f, d.podcast_id, d.category,
         d.duration_seconds * (e.completion_percentage / 100.0) / 60.0 AS minutes
  FROM listening_events e LEFT JOIN dim_episodes d ON e.episode_id = d.episode_id
  WHERE e.user_id IS NOT NULL
    AND e.event_timestamp >= TIMESTAMPTZ '2024-01-02 00:00:00+00'
    AND e.event_timestamp < TIMESTAMPTZ '2024-04-01 00:00:00+00'
), base AS (
  SELECT user_id,
         count(DISTINCT CAST(event_timestamp AS DATE)) / 90.0 AS listening_frequency,
         count(*) / 90.0 AS sessions_per_day,
         avg(minutes) AS avg_session_duration, avg(f) AS avg_completion_rate,
         count(*) FILTER (WHERE f < 0.1) / count(*) AS skip_rate,
         count(DISTINCT podcast_id) / count(*) AS content_diversity,
         count(DISTINCT episode_id) / count(*) AS episode_exploration,
         least(count(DISTINCT category) / 10.0, 1.0) AS genre_diversity,
         avg(minutes) AS avg_episode_duration, stddev_samp(minutes) AS sigma,
         count(*) FILTER (WHERE minutes < 15) / count(*) AS short_episode_preference,
         count(*) FILTER (WHERE minutes > 60) / count(*) AS long_episode_preference,
         least(count(DISTINCT platform) / 3.0, 1.0) AS platform_diversity,
         count(*) FILTER (WHERE dayofweek(event_timestamp) IN (0, 6)) / count(*)
           AS weekend_listening
  FROM ev GROUP BY user_id
), loyalty AS (
  SELECT user_id, max(c) / sum(c) AS primary_platform_loyalty FROM (
    SELECT user_id, platform, count(*) AS c FROM ev WHERE platform IS NOT NULL GROUP BY 1, 2)
  GROUP BY user_id
), peaks AS (
  SELECT user_id, max(CASE WHEN h BETWEEN 6 AND 11 THEN 1.0 ELSE 0.0 END) AS morning_listening,
         max(CASE WHEN h BETWEEN 18 AND 23 THEN 1.0 ELSE 0.0 END) AS evening_listening
  FROM (SELECT user_id, h, row_number() OVER (PARTITION BY user_id ORDER BY c DESC, h) AS rn
        FROM (SELECT user_id, hour(event_timestamp) AS h, count(*) AS c FROM ev GROUP BY 1, 2))
  WHERE rn <= 3 GROUP BY user_id
), user_features AS (
  SELECT b.user_id,
         coalesce(listening_frequency, 0) AS listening_frequency,
         coalesce(sessions_per_day, 0) AS sessions_per_day,
         coalesce(avg_session_duration, 0) AS avg_session_duration,
         coalesce(avg_completion_rate, 0) AS avg_completion_rate,
         coalesce(skip_rate, 0) AS skip_rate,
         coalesce(content_diversity, 0) AS content_diversity,
         coalesce(episode_exploration, 0) AS episode_exploration,
         coalesce(genre_diversity, 0) AS genre_diversity,
         coalesce(avg_episode_duration, 0) AS avg_episode_duration,
         CASE WHEN sigma IS NULL THEN 0.0 WHEN sigma = 0 THEN 0.5 ELSE 1.0 / (1.0 + sigma) END
           AS duration_consistency,
         coalesce(short_episode_preference, 0) AS short_episode_preference,
         coalesce(long_episode_preference, 0) AS long_episode_preference,
         coalesce(platform_diversity, 0) AS platform_diversity,
         coalesce(primary_platform_loyalty, 0) AS primary_platform_loyalty,
         coalesce(morning_listening, 0) AS morning_listening,
         coalesce(evening_listening, 0) AS evening_listening,
         coalesce(weekend_listening, 0) AS weekend_listening
  FROM base b LEFT JOIN loyalty l ON b.user_id = l.user_id
  LEFT JOIN peaks p ON b.user_id = p.user_id
)"""

USER_FEATURE_TABLE_SQL = with_warehouse(USER_FEATURES_CTE + "\nSELECT * FROM user_features")

_Z = ",\n".join(
    f"CASE WHEN coalesce(stddev_pop({c}) OVER (), 0) = 0 THEN 0.0 "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}" for c in _FEATURES)
STANDARDIZED_USER_FEATURES_SQL = with_warehouse(
    USER_FEATURES_CTE + f"\nSELECT user_id, {_Z} FROM user_features")

CHURN_RISK_SQL = with_warehouse(USER_FEATURES_CTE + """
SELECT user_id, least(greatest(1.0 - (listening_frequency + avg_completion_rate
                                      + (1.0 - skip_rate)) / 3.0, 0.0), 1.0) AS churn_risk
FROM user_features""")

USER_PREFERENCES_SQL = with_warehouse(USER_FEATURES_CTE + """
SELECT user_id,
       CASE WHEN genre_diversity > 0.5 THEN 'varied' ELSE 'focused' END AS content_type,
       CASE WHEN short_episode_preference > 0.5 THEN 'short' ELSE 'long' END AS episode_length,
       CASE WHEN morning_listening > 0.5 THEN 'morning' ELSE 'evening' END AS listening_time,
       CASE WHEN platform_diversity > 0.5 THEN 'multi-platform' ELSE 'single-platform' END
         AS platform_preference
FROM user_features""")

EPISODE_TEMPORAL_FEATURES_SQL = with_warehouse("""
SELECT episode_id, 0.0 AS hour_norm, (isodow(published_date) - 1) / 6.0 AS weekday_norm,
       day(published_date) / 31.0 AS day_norm, month(published_date) / 12.0 AS month_norm,
       (quarter(published_date) - 1) / 3.0 AS quarter_norm,
       CASE WHEN isodow(published_date) >= 6 THEN 1.0 ELSE 0.0 END AS is_weekend,
       CASE WHEN (month(published_date) = 1 AND day(published_date) = 1)
                 OR (month(published_date) = 7 AND day(published_date) = 4)
                 OR (month(published_date) = 12 AND day(published_date) = 25) THEN 1.0 ELSE 0.0 END
         AS is_holiday
FROM dim_episodes""")

_POS = ("amazing", "great", "excellent", "fantastic", "awesome", "best")
_NEG = ("bad", "terrible", "awful", "worst", "horrible", "disappointing")


def _hits(text: str, words) -> str:
    return " + ".join(f"CAST(contains(lower(coalesce({text}, '')), '{w}') AS INTEGER)" for w in words)


def _score(text: str) -> str:
    p, n = _hits(text, _POS), _hits(text, _NEG)
    return f"(CASE WHEN ({p}) + ({n}) = 0 THEN 0.5 ELSE ({p}) / (({p}) + ({n}))::DOUBLE END)"


EPISODE_TEXT_FEATURES_SQL = with_warehouse(f"""
SELECT episode_id,
       CAST(length(coalesce(episode_title, '')) AS DOUBLE) AS title_length,
       CAST(length(coalesce(episode_description, '')) AS DOUBLE) AS description_length,
       CAST(len(regexp_extract_all(coalesce(episode_title, ''), '\\S+')) AS DOUBLE) AS title_words,
       CAST(len(regexp_extract_all(coalesce(episode_description, ''), '\\S+')) AS DOUBLE)
         AS description_words,
       CAST(length(coalesce(episode_description, ''))
            - length(replace(coalesce(episode_description, ''), '.', '')) + 1 AS DOUBLE)
         AS description_sentences,
       CASE WHEN contains(coalesce(episode_title, ''), '?') THEN 1.0 ELSE 0.0 END
         AS title_has_question,
       CASE WHEN regexp_matches(coalesce(episode_title, ''), '[0-9]') THEN 1.0 ELSE 0.0 END
         AS title_has_number,
       {_score('episode_title')} AS title_sentiment,
       {_score('episode_description')} AS description_sentiment
FROM dim_episodes""")

LEXICON_SENTIMENT_SQL = f"""
SELECT episode_id, CAST({_hits('description', _POS)} AS INTEGER) AS positive_hits,
       CAST({_hits('description', _NEG)} AS INTEGER) AS negative_hits,
       {_score('description')} AS sentiment
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY episode_id
                                                  ORDER BY ingestion_timestamp DESC) AS rn
                     FROM rss_episodes WHERE episode_id IS NOT NULL) WHERE rn = 1)"""

HEURISTIC_FORECAST_SQL = with_warehouse("""
SELECT episode_id, downloads, downloads * 7 // 10 AS downloads_low,
       downloads * 13 // 10 AS downloads_high, 0.8 AS success_probability,
       list_filter([CASE WHEN t < 30 THEN 'Consider a more descriptive title' END,
                    CASE WHEN s < 100 THEN 'Add more detailed description' END,
                    CASE WHEN m < 20 THEN 'Consider longer episode format' END],
                   lambda x: x IS NOT NULL) AS tips
FROM (SELECT episode_id, t, s, m,
             CAST(trunc(10000.0 * least(t / 50.0, 1.5) * least(s / 200.0, 1.3)
                        * least(m / 60.0, 1.2) * 0.5) AS BIGINT) AS downloads
      FROM (SELECT episode_id, CAST(length(coalesce(episode_title, '')) AS DOUBLE) AS t,
                   CAST(length(coalesce(episode_description, '')) AS DOUBLE) AS s,
                   coalesce(floor(duration_minutes), 0) AS m
            FROM dim_episodes))""")


def _history_cols():
    cols = []
    for d in (7, 14, 30, 90):
        cond = f"o.published_date >= e.published_date - {d}"
        cols += [f"CAST(count(o.episode_id) FILTER (WHERE {cond}) AS DOUBLE) AS episodes_{d}",
                 f"coalesce(avg(m.downloads) FILTER (WHERE {cond}), 0) AS downloads_{d}",
                 f"coalesce(avg(m.avg_completion_rate) FILTER (WHERE {cond}), 0) AS completion_{d}",
                 f"coalesce(avg(m.avg_engagement) FILTER (WHERE {cond}), 0) AS engagement_{d}"]
    return ",\n       ".join(cols)


EPISODE_HISTORY_FEATURES_SQL = with_warehouse(f""", {EPISODE_METRICS_CTE.strip()}
SELECT e.episode_id,
       {_history_cols()}
FROM dim_episodes e
LEFT JOIN dim_episodes o ON o.podcast_id = e.podcast_id
     AND o.published_date >= e.published_date - 90 AND o.published_date <= e.published_date - 1
LEFT JOIN episode_metrics m ON m.episode_id = o.episode_id
GROUP BY e.episode_id""")

INTERACTION_MATRIX_SQL = with_warehouse("""
, rows AS (
  SELECT DISTINCT e.user_id, d.podcast_id, e.episode_id, e.completion_percentage / 100.0 AS rating,
         e.platform, e.event_timestamp
  FROM listening_events e JOIN dim_episodes d ON e.episode_id = d.episode_id
  WHERE e.completion_percentage > 0 AND e.user_id IS NOT NULL AND d.podcast_id IS NOT NULL
)
SELECT r.*, CAST(u.i AS INTEGER) AS user_index, CAST(p.i AS INTEGER) AS item_index
FROM rows r
JOIN (SELECT user_id, dense_rank() OVER (ORDER BY user_id) - 1 AS i FROM (SELECT DISTINCT user_id FROM rows)) u
  ON r.user_id = u.user_id
JOIN (SELECT podcast_id, dense_rank() OVER (ORDER BY podcast_id) - 1 AS i
      FROM (SELECT DISTINCT podcast_id FROM rows)) p ON r.podcast_id = p.podcast_id""")

POPULAR_FALLBACK_SQL = with_warehouse("""
SELECT CAST(row_number() OVER (ORDER BY unique_listeners DESC, podcast_id) AS INTEGER) AS rank,
       podcast_id, podcast_title,
       [0.5, 0.4, 0.3][row_number() OVER (ORDER BY unique_listeners DESC, podcast_id)] AS score
FROM (SELECT * FROM podcast_performance ORDER BY unique_listeners DESC, podcast_id LIMIT 3)""")


def _j(field: str) -> str:
    return f"CASE WHEN json_valid(value) THEN value ->> '$.{field}' END"


_CAP = "coalesce(least({x}, {cap}), {cap})"

PARSE_EVENT_STREAM_SQL = f"""
SELECT topic, "partition", kafka_offset, kafka_timestamp, key, event_id, user_id, episode_id,
       session_id, event_type, platform, completion_percentage, position_seconds, skip_count,
       rewind_count, event_timestamp, strftime(event_timestamp, '%Y-%m-%d') AS event_date,
       CAST(hour(event_timestamp) AS INTEGER) AS event_hour,
       (event_id IS NOT NULL AND user_id IS NOT NULL AND episode_id IS NOT NULL
        AND event_timestamp IS NOT NULL) AS is_valid,
       coalesce(event_type = 'play', false) AS is_session_start,
       coalesce(event_type IN ('complete', 'skip'), false) AS is_session_end,
       CASE WHEN completion_percentage IS NULL THEN 0.0
            WHEN completion_percentage >= 80 THEN least(100.0, 90 + CASE WHEN position_seconds > 3600
                 THEN 10 ELSE 5 END + {_CAP.format(x='rewind_count * 2.0', cap='10.0')}
                 - {_CAP.format(x='skip_count * 3.0', cap='15.0')})
            WHEN completion_percentage >= 50 THEN least(100.0, 60 + (completion_percentage - 50) * 0.6
                 + CASE WHEN position_seconds > 3600 THEN 5 ELSE 2 END
                 + {_CAP.format(x='rewind_count * 1.5', cap='8.0')}
                 - {_CAP.format(x='skip_count * 2.0', cap='10.0')})
            WHEN completion_percentage >= 25 THEN least(100.0, 30 + (completion_percentage - 25) * 1.2
                 + CASE WHEN position_seconds > 3600 THEN 3 ELSE 1 END
                 + {_CAP.format(x='rewind_count * 1.0', cap='5.0')}
                 - {_CAP.format(x='skip_count * 1.5', cap='8.0')})
            ELSE greatest(0.0, completion_percentage + {_CAP.format(x='rewind_count * 1.0', cap='3.0')}
                 - {_CAP.format(x='skip_count * 1.0', cap='5.0')}) END AS stream_engagement_score
FROM (
  SELECT topic, "partition", kafka_offset, kafka_timestamp, key,
         {_j('event_id')} AS event_id, {_j('user_id')} AS user_id,
         {_j('episode_id')} AS episode_id, {_j('session_id')} AS session_id,
         {_j('event_type')} AS event_type, {_j('platform')} AS platform,
         TRY_CAST({_j('completion_percentage')} AS DOUBLE) AS completion_percentage,
         TRY_CAST({_j('position_seconds')} AS INTEGER) AS position_seconds,
         TRY_CAST({_j('skip_count')} AS INTEGER) AS skip_count,
         TRY_CAST({_j('rewind_count')} AS INTEGER) AS rewind_count,
         TRY_CAST({_j('timestamp')} AS TIMESTAMPTZ) AS event_timestamp
  FROM event_stream)"""
