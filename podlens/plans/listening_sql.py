"""Reference SQL (DuckDB dialect) for the listening analyses and the dashboard table."""

from podlens.plans.warehouse_sql import PODCAST_HISTORY_SCD2_SQL, with_warehouse

_AS_OF = "TIMESTAMPTZ '2024-04-01 00:00:00+00'"

PODCAST_AUDIENCE_OVERLAP_SQL = with_warehouse("""
, heard AS (SELECT DISTINCT podcast_id, user_id FROM fct_listening_events
            WHERE podcast_id IS NOT NULL AND user_id IS NOT NULL),
audience AS (SELECT podcast_id, count(*) AS n FROM heard GROUP BY podcast_id),
shared AS (SELECT a.podcast_id, b.podcast_id AS other_podcast_id, count(*) AS shared_listeners
           FROM heard a JOIN heard b USING (user_id) WHERE a.podcast_id <> b.podcast_id GROUP BY ALL),
scored AS (SELECT s.*, s.shared_listeners / (x.n + y.n - s.shared_listeners) AS overlap
           FROM shared s JOIN audience x USING (podcast_id) JOIN audience y ON y.podcast_id = s.other_podcast_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY podcast_id ORDER BY overlap DESC, other_podcast_id) AS INTEGER) AS rank
           FROM scored)
SELECT podcast_id, rank, other_podcast_id, shared_listeners, overlap FROM ranked WHERE rank <= 10""")

PODCAST_LISTENING_ANOMALIES_SQL = with_warehouse(f"""
, counts AS (SELECT podcast_id, CAST(event_timestamp AS DATE) AS metric_date, count(*) AS events FROM fct_listening_events
             WHERE podcast_id IS NOT NULL AND event_timestamp < {_AS_OF} GROUP BY ALL),
days AS (SELECT podcast_id, min(metric_date) AS first_day,
                CAST(unnest(generate_series(min(metric_date), DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS metric_date
         FROM counts GROUP BY podcast_id),
series AS (SELECT d.podcast_id, d.first_day, d.metric_date, coalesce(c.events, 0) AS events
           FROM days d LEFT JOIN counts c ON c.podcast_id = d.podcast_id AND c.metric_date = d.metric_date),
sums AS (SELECT *, CAST(sum(events) OVER w AS HUGEINT) AS s, CAST(sum(events * events) OVER w AS HUGEINT) AS q FROM series
         WINDOW w AS (PARTITION BY podcast_id ORDER BY metric_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT podcast_id, metric_date, events, s / 28.0 AS baseline_mean, sqrt((28 * q - s * s) / 756.0) AS baseline_deviation,
       CASE WHEN 27 * (28 * events - s) * (28 * events - s) <= 112 * (28 * q - s * s) THEN 'normal'
            WHEN 28 * events > s THEN 'spike' ELSE 'drop' END AS status
FROM sums WHERE metric_date >= first_day + 28""")

LISTENER_RETENTION_COHORTS_SQL = with_warehouse(f"""
, weeks AS (SELECT DISTINCT podcast_id, user_id, CAST(date_trunc('week', event_timestamp) AS DATE) AS week
            FROM fct_listening_events
            WHERE podcast_id IS NOT NULL AND user_id IS NOT NULL AND event_timestamp < {_AS_OF}),
since AS (SELECT podcast_id, user_id, min(week) AS cohort_week FROM weeks GROUP BY ALL),
sizes AS (SELECT podcast_id, cohort_week, count(*) AS cohort_size FROM since GROUP BY ALL),
grid AS (SELECT *, CAST(unnest(range(0, (DATE '2024-04-01' - cohort_week) // 7)) AS INTEGER) AS weeks_after FROM sizes),
active AS (SELECT podcast_id, cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_after, count(*) AS n
           FROM weeks JOIN since USING (podcast_id, user_id) GROUP BY ALL)
SELECT g.podcast_id, g.cohort_week, g.weeks_after, g.cohort_size, coalesce(a.n, 0) AS active_listeners,
       coalesce(a.n, 0) / g.cohort_size AS retention_rate
FROM grid g LEFT JOIN active a USING (podcast_id, cohort_week, weeks_after)""")

EPISODE_DROPOFF_CURVE_SQL = with_warehouse("""
, tenths AS (SELECT CAST(unnest(range(1, 11)) AS INTEGER) AS tenth),
known AS (SELECT * FROM fct_listening_events WHERE session_id IS NOT NULL AND episode_id IS NOT NULL
          AND (completion_percentage IS NOT NULL OR (position_seconds IS NOT NULL AND episode_duration_seconds > 0))),
plays AS (SELECT session_id, episode_id, tenth,
                 bool_or(CASE WHEN completion_percentage IS NOT NULL THEN completion_percentage >= 10 * tenth
                              ELSE 10 * position_seconds >= tenth * episode_duration_seconds END) AS reached
          FROM known CROSS JOIN tenths GROUP BY ALL)
SELECT episode_id, tenth, count(*) AS plays, count_if(reached) AS still_listening, count_if(reached) / count(*) AS listening_share
FROM plays GROUP BY ALL""")

_METRICS = """SELECT tenant_id, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
                     avg(completion_percentage) AS average_completion
              FROM listening_events WHERE event_timestamp >= {at} - INTERVAL 30 DAY AND event_timestamp < {at} GROUP BY tenant_id"""
_ROW = """SELECT tenant_id, '{name}' AS metric_name, {now} AS metric_value, {now} - {before} AS metric_change_24h,
                 {as_of} AS last_updated FROM both_windows"""
_COUNT = "CAST(coalesce({}, 0) AS DOUBLE)"

REFRESH_DASHBOARD_METRICS_SQL = f"""
WITH now_ AS ({_METRICS.format(at=_AS_OF)}),
before_ AS ({_METRICS.format(at=f"({_AS_OF} - INTERVAL 1 DAY)")}),
both_windows AS (SELECT coalesce(n.tenant_id, b.tenant_id) AS tenant_id, n.total_events AS n1, b.total_events AS b1,
                        n.unique_users AS n2, b.unique_users AS b2, n.average_completion AS n3, b.average_completion AS b3
                 FROM now_ n FULL JOIN before_ b ON n.tenant_id = b.tenant_id)
{_ROW.format(name="total_events", now=_COUNT.format("n1"), before=_COUNT.format("b1"), as_of=_AS_OF)} UNION ALL
{_ROW.format(name="unique_users", now=_COUNT.format("n2"), before=_COUNT.format("b2"), as_of=_AS_OF)} UNION ALL
{_ROW.format(name="average_completion", now="n3", before="b3", as_of=_AS_OF)}"""

CATEGORY_LISTENING_HISTORY_SQL = with_warehouse(f"""
, versions AS (SELECT *, row_number() OVER (PARTITION BY podcast_id ORDER BY valid_from) AS number FROM ({PODCAST_HISTORY_SCD2_SQL})),
heard AS (SELECT f.*, v.category, v.category IS DISTINCT FROM o.category AS moved FROM fct_listening_events f
          LEFT JOIN versions v ON v.podcast_id = f.podcast_id AND (f.event_timestamp >= v.valid_from OR v.number = 1)
                               AND (f.event_timestamp < v.valid_to OR v.valid_to IS NULL)
          LEFT JOIN versions o ON o.podcast_id = f.podcast_id AND o.valid_to IS NULL
          WHERE f.podcast_id IS NOT NULL AND f.event_timestamp IS NOT NULL)
SELECT CAST(date_trunc('month', event_timestamp) AS DATE) AS month, category, count(*) AS total_events,
       count(DISTINCT user_id) AS unique_listeners, count(DISTINCT podcast_id) AS podcasts,
       avg(completion_fraction) AS avg_completion_rate, count_if(moved) AS moved_events
FROM heard GROUP BY ALL""")

MENTION_LISTENING_IMPACT_SQL = with_warehouse("""
, days AS (SELECT CAST(unnest(range(0, 90)) AS INTEGER) AS d),
lags AS (SELECT CAST(unnest(range(0, 8)) AS INTEGER) AS lag_days),
mentioned AS (SELECT p.podcast_id, CAST(m.mention_timestamp AS DATE) - DATE '2024-01-02' AS d, count(*) AS n
              FROM (SELECT DISTINCT ON (mention_id) * FROM social_mentions) m
              JOIN dim_podcast p ON replace(lower(p.podcast_title), ' ', '_') = m.podcast_id
              WHERE CAST(m.mention_timestamp AS DATE) BETWEEN DATE '2024-01-02' AND DATE '2024-03-31' GROUP BY ALL),
listened AS (SELECT podcast_id, CAST(event_timestamp AS DATE) - DATE '2024-01-02' AS d, count(*) AS n FROM fct_listening_events
             WHERE podcast_id IS NOT NULL AND CAST(event_timestamp AS DATE) BETWEEN DATE '2024-01-02' AND DATE '2024-03-31' GROUP BY ALL),
pairs AS (SELECT p.podcast_id, lag_days, coalesce(m.n, 0) AS x, coalesce(e.n, 0) AS y
          FROM (SELECT podcast_id FROM mentioned INTERSECT SELECT podcast_id FROM listened) p CROSS JOIN lags CROSS JOIN days
          LEFT JOIN mentioned m ON m.podcast_id = p.podcast_id AND m.d = days.d
          LEFT JOIN listened e ON e.podcast_id = p.podcast_id AND e.d = days.d + lag_days
          WHERE days.d + lag_days < 90)
SELECT podcast_id, lag_days, CAST(sum(x) AS BIGINT) AS mentions, CAST(sum(y) AS BIGINT) AS events,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 6) END AS correlation
FROM pairs GROUP BY ALL""")
