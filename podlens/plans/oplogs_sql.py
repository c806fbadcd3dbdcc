"""Reference SQL (DuckDB dialect) for the operational-log reports."""

AUDIT_SEVERITY_SQL = """
SELECT logged_at, event_type, user_id, ip_address, severity AS logged_severity, sev AS severity,
       (severity IS NULL OR severity <> sev) AS mismatch
FROM (SELECT *, CASE WHEN event_type IN ('login', 'logout', 'api_access') THEN 'low'
                     WHEN event_type IN ('permission_change', 'config_change') THEN 'high'
                     WHEN event_type = 'security_alert' THEN 'critical' ELSE 'medium' END AS sev
      FROM audit_log)"""

FAILED_AUTH_BLOCKS_SQL = """
WITH fails AS (
  SELECT ip_address, logged_at FROM audit_log
  WHERE event_type = 'failed_auth' AND ip_address IS NOT NULL
), counted AS (
  SELECT f.ip_address, f.logged_at,
         (SELECT count(*) FROM fails g WHERE g.ip_address = f.ip_address
            AND g.logged_at > f.logged_at - INTERVAL 1 HOUR AND g.logged_at <= f.logged_at) AS recent
  FROM fails f
), blocked AS (
  SELECT ip_address, min(logged_at) AS blocked_at FROM counted WHERE recent >= 5 GROUP BY ip_address
)
SELECT b.ip_address, b.blocked_at,
       (SELECT count(*) FROM fails f WHERE f.ip_address = b.ip_address) AS failures,
       (SELECT max(recent) FROM counted c WHERE c.ip_address = b.ip_address
          AND c.logged_at = b.blocked_at) AS failures_in_window,
       (SELECT count(*) FROM audit_log a WHERE a.ip_address = b.ip_address
          AND a.logged_at >= b.blocked_at) AS events_after_block
FROM blocked b"""

RATE_LIMIT_BREACHES_SQL = """
WITH reqs AS (
  SELECT logged_at, ip_address, user_id FROM audit_log
  WHERE event_type = 'api_access' AND ip_address IS NOT NULL
)
SELECT * FROM (
  SELECT r.logged_at, r.ip_address, r.user_id,
         (SELECT count(*) FROM reqs q WHERE q.ip_address = r.ip_address
            AND q.logged_at >= r.logged_at - INTERVAL 3600 SECOND AND q.logged_at < r.logged_at)
           AS prior_requests
  FROM reqs r) WHERE prior_requests >= 100"""

TENANT_USAGE_SQL = """
WITH RECURSIVE ch AS (
  SELECT DISTINCT * FROM usage_changes
), starts AS (
  SELECT tenant_id, unnest(map_keys(usage)) AS resource, unnest(map_values(usage)) AS u0
  FROM tenants
), keys AS (
  SELECT tenant_id, resource FROM ch UNION SELECT tenant_id, resource FROM starts
), ordered AS (
  SELECT c.*, row_number() OVER (PARTITION BY tenant_id, resource
                                 ORDER BY changed_at, change_id) AS i
  FROM ch c
), walk AS (
  SELECT k.tenant_id, k.resource, 0 AS i, CAST(coalesce(s.u0, 0) AS BIGINT) AS u
  FROM keys k LEFT JOIN starts s ON k.tenant_id = s.tenant_id AND k.resource = s.resource
  UNION ALL
  SELECT w.tenant_id, w.resource, o.i, greatest(0, w.u + o.delta)
  FROM walk w JOIN ordered o ON o.tenant_id = w.tenant_id AND o.resource = w.resource
                             AND o.i = w.i + 1
)
SELECT k.tenant_id, k.resource,
       (SELECT u FROM walk w WHERE w.tenant_id = k.tenant_id AND w.resource = k.resource
        ORDER BY i DESC LIMIT 1) AS usage,
       (SELECT count(*) FROM ch c WHERE c.tenant_id = k.tenant_id AND c.resource = k.resource)
         AS changes,
       (SELECT max(changed_at) FROM ch c WHERE c.tenant_id = k.tenant_id AND c.resource = k.resource)
         AS last_activity
FROM keys k"""

QUERY_LOG_REPORT_SQL = """
SELECT count(*) AS total_queries, sum(bytes_processed) AS total_bytes_processed,
       sum(execution_time) AS total_execution_time,
       sum(execution_time) / count(*) AS avg_execution_time,
       sum(bytes_processed) / count(*) AS avg_bytes_processed,
       count(*) FILTER (WHERE cache_hit) / count(*) AS cache_hit_rate,
       sum(bytes_processed) / 1099511627776.0 * 5 AS estimated_cost_usd
FROM query_log"""

QUERY_LOG_TOP_SQL = """
SELECT 'slowest' AS list, CAST(row_number() OVER (ORDER BY execution_time DESC, job_id) AS INTEGER)
         AS rank, job_id, query_hash, execution_time, bytes_processed
FROM (SELECT * FROM query_log WHERE execution_time IS NOT NULL
      ORDER BY execution_time DESC, job_id LIMIT 5)
UNION ALL
SELECT 'largest', CAST(row_number() OVER (ORDER BY bytes_processed DESC, job_id) AS INTEGER),
       job_id, query_hash, execution_time, bytes_processed
FROM (SELECT * FROM query_log ORDER BY bytes_processed DESC, job_id LIMIT 5)"""

_KEYWORDS = [("select", 1), ("from", 1), ("where", 1), ("limit", 1), ("join", 2), ("group by", 2),
             ("order by", 2), ("having", 2), ("window", 3), ("partition", 3), ("recursive", 3),
             ("pivot", 3), ("unpivot", 3), ("array", 4), ("struct", 4), ("nested", 4), ("ml.", 4),
             ("regexp", 4)]
_SCORE = " + ".join(f"CASE WHEN contains(t, '{w}') THEN {n} ELSE 0 END" for w, n in _KEYWORDS)

QUERY_LOG_FLAGS_SQL = f"""
SELECT query_hash, CAST(score AS INTEGER) AS score,
       CASE WHEN score <= 5 THEN 'simple' WHEN score <= 15 THEN 'medium'
            WHEN score <= 25 THEN 'complex' ELSE 'very_complex' END AS level,
       contains(t, 'select *') AS select_star,
       NOT contains(t, 'where') AND contains(t, 'from') AS no_where,
       contains(t, 'order by') AND NOT contains(t, 'limit') AS order_without_limit,
       contains(t, 'group by') AND contains(t, 'having') AS having_filter,
       contains(t, 'join') AS has_join,
       NOT (contains(t, '_table_suffix') OR contains(t, 'date(') OR contains(t, 'timestamp('))
         AS no_partition_hint
FROM (SELECT query_hash, t, {_SCORE} AS score FROM (
        SELECT query_hash, lower(any_value(query_text)) AS t FROM query_log GROUP BY query_hash))"""

LATENCY_REPORT_SQL = """
SELECT *, avg_latency_ms > 100 AS slow, cache_hit_rate < 0.5 AS low_cache,
       single_call_share > 0.8 AS mostly_single FROM (
  SELECT model_name, component, count(*) AS calls, avg(latency_ms) AS avg_latency_ms,
         min(latency_ms) AS min_latency_ms, max(latency_ms) AS max_latency_ms,
         quantile_cont(latency_ms, 0.95) AS p95_latency_ms,
         avg(batch_size / (latency_ms / 1000.0)) AS avg_throughput_rps,
         avg(memory_mb) AS avg_memory_mb,
         count(*) FILTER (WHERE success) / count(*) AS success_rate,
         count(*) FILTER (WHERE cache_hit) / count(*) AS cache_hit_rate,
         count(*) FILTER (WHERE batch_size = 1) / count(*) AS single_call_share
  FROM model_calls GROUP BY model_name, component)"""

METRIC_REGRESSIONS_SQL = """
WITH daily AS (
  SELECT model_name, CAST(started_at AS DATE) AS day, avg(latency_ms) AS value
  FROM model_calls GROUP BY 1, 2
), base AS (
  SELECT model_name, avg(value) + 2 * coalesce(stddev_samp(value), 0) AS threshold
  FROM daily WHERE day < DATE '2024-03-01' GROUP BY model_name
)
SELECT d.model_name, d.day, d.value, b.threshold, d.value > b.threshold AS regression
FROM daily d JOIN base b ON d.model_name = b.model_name WHERE d.day >= DATE '2024-03-01'"""

QUOTA_UTILIZATION_SQL = """
WITH RECURSIVE ch AS (
  SELECT DISTINCT * FROM usage_changes
), starts AS (
  SELECT tenant_id, unnest(map_keys(usage)) AS resource, unnest(map_values(usage)) AS u0
  FROM tenants
), keys AS (
  SELECT tenant_id, resource FROM ch UNION SELECT tenant_id, resource FROM starts
), ordered AS (
  SELECT c.*, row_number() OVER (PARTITION BY tenant_id, resource
                                 ORDER BY changed_at, change_id) AS i FROM ch c
), walk AS (
  SELECT k.tenant_id, k.resource, 0 AS i, CAST(coalesce(s.u0, 0) AS BIGINT) AS u
  FROM keys k LEFT JOIN starts s ON k.tenant_id = s.tenant_id AND k.resource = s.resource
  UNION ALL
  SELECT w.tenant_id, w.resource, o.i, greatest(0, w.u + o.delta)
  FROM walk w JOIN ordered o ON o.tenant_id = w.tenant_id AND o.resource = w.resource
                             AND o.i = w.i + 1
), final AS (
  SELECT tenant_id, resource, arg_max(u, i) AS usage FROM walk GROUP BY 1, 2
), pairs AS (
  SELECT t.tenant_id, t.status, t.quotas, t.usage AS umap, r.resource
  FROM tenants t, (VALUES ('podcasts'), ('episodes'), ('api_calls_per_hour'), ('storage_gb'),
                          ('users')) r(resource)
)
SELECT tenant_id, resource, quota, used AS usage,
       CASE WHEN quota > 0 THEN CAST(round(CAST(used AS DECIMAL(38,6)) * 100 / quota, 2) AS DOUBLE)
       END AS utilization_pct,
       coalesce(status = 'active', false) AND coalesce(quota = -1 OR used + 1 <= quota, false)
         AS allowed
FROM (
  SELECT p.tenant_id, p.resource, p.status, CAST(p.quotas[p.resource] AS BIGINT) AS quota,
         CAST(coalesce(f.usage, p.umap[p.resource], 0) AS BIGINT) AS used
  FROM pairs p LEFT JOIN final f ON p.tenant_id = f.tenant_id AND p.resource = f.resource)"""

BLOCKED_ADDRESS_EVENTS_SQL = f"""
WITH blocks AS ({FAILED_AUTH_BLOCKS_SQL})
SELECT a.logged_at, a.event_type, a.user_id, a.tenant_id, a.ip_address, a.severity
FROM audit_log a JOIN blocks b ON a.ip_address = b.ip_address AND a.logged_at >= b.blocked_at"""

DECRYPT_COLUMNS_SQL = "SELECT logged_at, event_type, user_id, ip_address, tenant_id FROM audit_log"
