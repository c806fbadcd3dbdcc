"""Reference SQL (DuckDB dialect) for the warehouse models.

Each constant is a complete query over the raw tables registered as views
under their own names.  The test suite runs them in DuckDB and compares the
rows with the Spark jobs.  Shared steps are CTE fragments so that every
model's SQL states its whole lineage.
"""

# Strip any leading and trailing whitespace.
_TRIM = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"


def trim(expr: str) -> str:
    return _TRIM.format(expr)


def skey(*exprs: str) -> str:
    parts = ", ".join(f"coalesce(CAST({e} AS VARCHAR), '_dbt_utils_surrogate_key_null_')"
                      for e in exprs)
    return f"md5(concat_ws('-', {parts}))"


def rx(pattern: str) -> str:
    return f"nullif(regexp_extract(raw_content, '{pattern}', 1), '')"


def round_half_up(expr: str, places: int) -> str:
    """Half away from zero on the shortest decimal form, like Spark's round."""
    return (f"CAST(round(CAST(CAST(CAST({expr} AS DOUBLE) AS VARCHAR) AS DECIMAL(38,12)), "
            f"{places}) AS DOUBLE)")


def exact_mean(expr: str, places: int) -> str:
    """Mean rounded half away from zero, computed in integers from the decimal text."""
    units = (f"CAST(sum(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,12))) * 1000000000000 "
             f"AS HUGEINT)")
    scale = 10 ** places
    return (f"(CASE WHEN count({expr}) = 0 THEN NULL ELSE CAST(sign({units}) * "
            f"((2 * abs({units}) * {scale} + count({expr}) * 1000000000000) // "
            f"(2 * count({expr}) * 1000000000000)) AS DOUBLE) / {scale} END)")


STAGE_PODCASTS_CTE = f"""
stage_podcasts AS (
  SELECT *, {skey('podcast_title', 'podcast_description', 'category', 'author')} AS content_hash
  FROM (
    SELECT
      {skey('feed_url')} AS podcast_id,
      feed_url,
      {trim('title')} AS podcast_title,
      {trim('description')} AS podcast_description,
      coalesce({rx('<language>([^<]+)</language>')}, 'en') AS language,
      coalesce({rx('<category>([^<]+)</category>')}, 'General') AS category,
      coalesce({rx('<itunes:author>([^<]+)</itunes:author>')},
               {rx('<author>([^<]+)</author>')}, 'Unknown') AS author,
      {rx('<link>([^<]+)</link>')} AS website_url,
      coalesce({rx('<itunes:image href="([^"]+)"')},
               {rx('<image><url>([^<]+)</url></image>')}) AS image_url,
      coalesce({rx('<itunes:explicit>([^<]+)</itunes:explicit>')} IN ('true', 'yes'), false)
        AS explicit_flag,
      TRY_CAST({rx('<itunes:episode>([0-9]+)</itunes:episode>')} AS INTEGER) AS total_episodes,
      published_date,
      ingestion_timestamp,
      source_type,
      CASE WHEN description IS NOT NULL AND length({trim('description')}) > 100 THEN 3
           WHEN description IS NOT NULL AND length({trim('description')}) > 50 THEN 2
           WHEN description IS NOT NULL AND length({trim('description')}) > 0 THEN 1
           ELSE 0 END AS content_richness_score
    FROM rss_feeds
    WHERE ingestion_timestamp >= TIMESTAMPTZ '2020-01-01 00:00:00+00'
      AND title IS NOT NULL AND feed_url IS NOT NULL
      AND {trim('title')} <> '' AND {trim('feed_url')} <> ''
  )
)"""

STAGE_EPISODES_CTE = f"""
stage_episodes AS (
  SELECT
    {skey('episode_id')} AS episode_key,
    episode_id,
    {skey('feed_url')} AS podcast_id,
    feed_url,
    {trim('title')} AS episode_title,
    {trim('description')} AS episode_description,
    duration_seconds,
    CASE WHEN duration_seconds >= 0 THEN ((duration_seconds * 10 + 30) // 60) / 10.0
         ELSE -(((-duration_seconds) * 10 + 30) // 60) / 10.0 END AS duration_minutes,
    episode_number,
    published_date,
    audio_url,
    ingestion_timestamp,
    source_type
  FROM rss_episodes
  WHERE ingestion_timestamp >= TIMESTAMPTZ '2020-01-01 00:00:00+00'
    AND episode_id IS NOT NULL AND title IS NOT NULL AND {trim('title')} <> ''
)"""

STAGE_EVENTS_CTE = f"""
stage_events AS (
  SELECT event_id, user_id, episode_id, {skey('episode_id')} AS episode_key, session_id,
         event_type, event_timestamp, position_seconds, completion_percentage,
         completion_percentage / 100.0 AS completion_fraction,
         platform, device_type, location_country, ingestion_timestamp
  FROM listening_events
  WHERE ingestion_timestamp >= TIMESTAMPTZ '2020-01-01 00:00:00+00'
)"""

DIM_PODCAST_CTE = """
dim_podcast AS (
  SELECT podcast_id, podcast_title, podcast_description, category, language, author,
         website_url, feed_url AS rss_feed_url, image_url, explicit_flag, total_episodes,
         content_hash, source_type AS source_system, ingestion_timestamp AS source_updated_at,
         DATE '2024-04-01' AS effective_date, DATE '9999-12-31' AS expiration_date,
         true AS is_current
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY podcast_id
      ORDER BY ingestion_timestamp DESC,
               CASE source_type WHEN 'rss' THEN 3 WHEN 'spotify' THEN 2
                                WHEN 'apple' THEN 1 ELSE 0 END DESC) AS rn
    FROM stage_podcasts)
  WHERE rn = 1
)"""

DIM_EPISODES_CTE = """
dim_episodes AS (
  SELECT e.episode_key, e.episode_id, e.podcast_id, e.episode_title, e.episode_description,
         e.duration_seconds, e.duration_minutes,
         CASE WHEN e.duration_seconds >= 3600 THEN 'long'
              WHEN e.duration_seconds >= 1800 THEN 'medium' ELSE 'short' END
           AS duration_category,
         e.episode_number, e.published_date, e.audio_url,
         p.podcast_title, p.category, p.author
  FROM (
    SELECT *, row_number() OVER (PARTITION BY episode_id ORDER BY ingestion_timestamp DESC) AS rn
    FROM stage_episodes) e
  LEFT JOIN dim_podcast p ON e.podcast_id = p.podcast_id
  WHERE e.rn = 1
)"""

# Batch engagement in exact decimals; completion enters through its shortest
# decimal text.
_P = "CAST(CAST(v.completion_percentage AS VARCHAR) AS DECIMAL(24,12))"
_W = "v.w"
_L = "v.episode_duration_seconds > 3600"
ENGAGEMENT_SQL = f"""CAST(round(CASE
  WHEN v.completion_percentage IS NULL THEN NULL
  WHEN {_P} >= 80 THEN least(100, (90 + CASE WHEN {_L} THEN 10 ELSE 5 END) * {_W})
  WHEN {_P} >= 50 THEN least(100, (60 + ({_P} - 50) * 0.6 + CASE WHEN {_L} THEN 5 ELSE 2 END) * {_W})
  WHEN {_P} >= 25 THEN least(100, (30 + ({_P} - 25) * 0.8 + CASE WHEN {_L} THEN 3 ELSE 1 END) * {_W})
  ELSE greatest(0, {_P} * {_W}) END, 1) AS DOUBLE)"""

FACT_CTE = f"""
fct_listening_events AS (
  SELECT v.event_id, v.user_id, v.session_id, v.episode_id, v.episode_key, v.podcast_id,
         v.event_type, v.event_timestamp, v.position_seconds, v.completion_percentage,
         v.completion_fraction, v.platform, v.device_type, v.location_country,
         v.episode_duration_seconds, CAST(v.w AS DOUBLE) AS platform_weight,
         {ENGAGEMENT_SQL} AS engagement_score,
         v.ingestion_timestamp
  FROM (
    SELECT s.event_id, s.user_id, s.session_id, s.episode_id, d.episode_key, d.podcast_id,
           s.event_type, s.event_timestamp, s.position_seconds, s.completion_percentage,
           s.completion_fraction, s.platform, s.device_type, s.location_country,
           CAST(coalesce(d.duration_seconds, 0) AS BIGINT) AS episode_duration_seconds,
           CASE s.platform WHEN 'ios' THEN 1.10::DECIMAL(5,2) WHEN 'android' THEN 1.00::DECIMAL(5,2)
                WHEN 'web' THEN 0.90::DECIMAL(5,2) ELSE 1.05::DECIMAL(5,2) END AS w,
           s.ingestion_timestamp
    FROM (
      SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingestion_timestamp DESC) AS rn
      FROM stage_events WHERE event_id IS NOT NULL) s
    LEFT JOIN dim_episodes d ON s.episode_id = d.episode_id
    WHERE s.rn = 1) v
)"""

PERFORMANCE_CTE = f"""
podcast_performance AS (
  SELECT p.podcast_id, p.podcast_title, p.category, p.author,
         coalesce(e.total_episodes, 0) AS total_episodes,
         coalesce(e.avg_minutes, 0) AS avg_episode_minutes,
         coalesce(f.events, 0) AS total_listening_events,
         coalesce(f.listeners, 0) AS unique_listeners,
         coalesce(f.sessions, 0) AS total_sessions,
         coalesce(f.completions, 0) AS completions,
         coalesce(f.avg_fraction, 0) AS avg_completion_rate,
         coalesce(f.avg_score, 0) AS avg_engagement_score
  FROM dim_podcast p
  LEFT JOIN (SELECT podcast_id, count(*) AS total_episodes,
                    {exact_mean('duration_minutes', 1)} AS avg_minutes
             FROM dim_episodes GROUP BY podcast_id) e ON p.podcast_id = e.podcast_id
  LEFT JOIN (SELECT podcast_id, count(*) AS events, count(DISTINCT user_id) AS listeners,
                    count(DISTINCT session_id) AS sessions,
                    count(*) FILTER (WHERE event_type = 'complete') AS completions,
                    {exact_mean('completion_fraction', 3)} AS avg_fraction,
                    {exact_mean('engagement_score', 1)} AS avg_score
             FROM fct_listening_events WHERE podcast_id IS NOT NULL GROUP BY podcast_id) f
    ON p.podcast_id = f.podcast_id
)"""

WAREHOUSE_CTES = ",".join([STAGE_PODCASTS_CTE, STAGE_EPISODES_CTE, STAGE_EVENTS_CTE,
                           DIM_PODCAST_CTE, DIM_EPISODES_CTE, FACT_CTE, PERFORMANCE_CTE])


def with_warehouse(select: str) -> str:
    """A query over the warehouse models, with their full lineage as CTEs."""
    return f"WITH {WAREHOUSE_CTES}\n{select}"


STAGE_PODCASTS_SQL = with_warehouse("SELECT * FROM stage_podcasts")
STAGE_EPISODES_SQL = with_warehouse("SELECT * FROM stage_episodes")
STAGE_EVENTS_SQL = with_warehouse("SELECT * FROM stage_events")
DIM_PODCAST_CURRENT_SQL = with_warehouse("SELECT * FROM dim_podcast")
DIM_EPISODES_SQL = with_warehouse("SELECT * FROM dim_episodes")
FCT_LISTENING_EVENTS_SQL = with_warehouse("SELECT * FROM fct_listening_events")
PODCAST_PERFORMANCE_SQL = with_warehouse("SELECT * FROM podcast_performance")


def _history_sql(tracked, columns, with_type):
    changed = " OR ".join(f"lag({c}) OVER w IS DISTINCT FROM {c}" for c in tracked)
    cols = ", ".join(columns)
    extra = (", is_current, CASE WHEN k = 1 THEN 'INSERT' ELSE 'UPDATE' END AS change_type"
             if with_type else "")
    return with_warehouse(f"""
, podcast_loads AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY podcast_id, ingestion_timestamp
      ORDER BY CASE source_type WHEN 'rss' THEN 3 WHEN 'spotify' THEN 2
                                WHEN 'apple' THEN 1 ELSE 0 END DESC) AS rn
    FROM stage_podcasts) WHERE rn = 1
), marked AS (
  SELECT *, row_number() OVER w AS k, ({changed}) AS changed FROM podcast_loads
  WINDOW w AS (PARTITION BY podcast_id ORDER BY ingestion_timestamp)
), versions AS (
  SELECT *, ingestion_timestamp AS valid_from,
         lead(ingestion_timestamp) OVER (PARTITION BY podcast_id ORDER BY ingestion_timestamp)
           AS valid_to
  FROM marked WHERE k = 1 OR changed
)
SELECT {cols}, valid_from, valid_to{", valid_to IS NULL AS is_current" if with_type else ""}
       {extra.replace(", is_current", "") if with_type else ""}
FROM versions""")


PODCAST_HISTORY_SCD2_SQL = _history_sql(
    ["podcast_title", "podcast_description", "category", "author", "website_url", "explicit_flag"],
    ["podcast_id", "podcast_title", "podcast_description", "category", "author", "website_url",
     "explicit_flag", "total_episodes"], True)

PODCAST_SNAPSHOT_SQL = _history_sql(
    ["podcast_title", "category", "author", "total_episodes", "explicit_flag"],
    ["podcast_id", "podcast_title", "category", "author", "total_episodes", "explicit_flag"], False)
