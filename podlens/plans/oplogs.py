"""Operational logs as tables: audit severity, login-failure blocks, rate limits,
tenant usage and quotas, warehouse query log, model latency and encryption.

Trailing-window counts per address use a time-bucketed window: rows are
partitioned by (address, time bucket a few window lengths wide) and the rows
in the last window length of a bucket are also copied, as non-counted
helpers, into the next bucket.  Each partition then holds one bucket of one
address plus a window's worth of carried rows, so an address that floods the
log (a third of all rows, say) is spread over as many tasks as its active
buckets, instead of being sorted in a single task by a per-address window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podlens.operators.core import latest_per_key, round_half_up, top_n
from podlens.operators.percentiles import exact_percentiles

MICROS = 1_000_000

# Severity of audit events by type; anything else is medium.
LOW_SEVERITY = ("login", "logout", "api_access")
HIGH_SEVERITY = ("permission_change", "config_change")
CRITICAL_SEVERITY = ("security_alert",)


def severity_of(event_type: Column) -> Column:
    return (F.when(event_type.isin(*LOW_SEVERITY), "low")
            .when(event_type.isin(*HIGH_SEVERITY), "high")
            .when(event_type.isin(*CRITICAL_SEVERITY), "critical")
            .otherwise("medium"))


def audit_severity(audit: DataFrame) -> DataFrame:
    """Each audit row with its severity by type and whether the logged one disagrees."""
    sev = severity_of(F.col("event_type"))
    return audit.select(
        "logged_at", "event_type", "user_id", "ip_address",
        F.col("severity").alias("logged_severity"), sev.alias("severity"),
        (F.col("severity").isNull() | (F.col("severity") != sev)).alias("mismatch"))


def trailing_counts(rows: DataFrame, key: str, ts: str, span_seconds: int,
                    include_current: bool, bucket_spans: int = 4) -> DataFrame:
    """Adds ``window_count``: rows of the same key within the trailing span.

    ``include_current=True`` counts (t - span, t], the row itself and equal
    times included; ``False`` counts [t - span, t), strictly earlier rows.
    Buckets are ``bucket_spans`` spans wide, so only the last span of each
    bucket is copied forward (a quarter of the rows by default).
    """
    span = span_seconds * MICROS
    width = span * bucket_spans
    base = rows.withColumn("_us", F.unix_micros(F.col(ts))).withColumn(
        "_bucket", F.floor(F.col("_us") / F.lit(width))).withColumn("_own", F.lit(True))
    carried = base.where(F.col("_us") >= (F.col("_bucket") + 1) * width - span).withColumn(
        "_bucket", F.col("_bucket") + 1).withColumn("_own", F.lit(False))
    both = base.unionByName(carried)
    w = Window.partitionBy(key, "_bucket").orderBy("_us")
    if include_current:
        frame = w.rangeBetween(-(span - 1), 0)
    else:
        frame = w.rangeBetween(-span, -1)
    counted = both.withColumn("window_count", F.count(F.lit(1)).over(frame))
    return counted.where(F.col("_own")).drop("_us", "_bucket", "_own")


def failed_auth_blocks(audit: DataFrame, threshold: int = 5, span_seconds: int = 3600) -> DataFrame:
    """Addresses blocked at their ``threshold``-th failure within one hour, with activity after."""
    fails = audit.where((F.col("event_type") == "failed_auth") & F.col("ip_address").isNotNull()) \
        .select("ip_address", "logged_at")
    counted = trailing_counts(fails, "ip_address", "logged_at", span_seconds, include_current=True)
    first_block = counted.where(F.col("window_count") >= threshold).groupBy("ip_address").agg(
        F.min_by(F.struct("logged_at", "window_count"), F.col("logged_at")).alias("_b"))
    blocked = first_block.select("ip_address", F.col("_b.logged_at").alias("blocked_at"),
                                 F.col("_b.window_count").alias("failures_in_window"))
    totals = fails.groupBy("ip_address").agg(F.count(F.lit(1)).alias("failures"))
    after = audit.where(F.col("ip_address").isNotNull()).select("ip_address", "logged_at") \
        .join(blocked.select("ip_address", "blocked_at"), "ip_address") \
        .where(F.col("logged_at") >= F.col("blocked_at")) \
        .groupBy("ip_address").agg(F.count(F.lit(1)).alias("events_after_block"))
    return blocked.join(totals, "ip_address").join(after, "ip_address", "left").select(
        "ip_address", "blocked_at", "failures", F.col("failures_in_window").cast("long"),
        F.coalesce("events_after_block", F.lit(0).cast("long")).alias("events_after_block"))


def flag_blocked_events(audit: DataFrame, blocks: DataFrame) -> DataFrame:
    """Audit rows with ``blocked`` true from their address's block time on."""
    b = blocks.select("ip_address", "blocked_at")
    out = audit.join(b, "ip_address", "left")
    return out.withColumn("blocked", F.coalesce(F.col("logged_at") >= F.col("blocked_at"),
                                                F.lit(False))).drop("blocked_at")


def rate_limit_breaches(audit: DataFrame, limit: int = 100, span_seconds: int = 3600) -> DataFrame:
    """API requests made when their address already sent ``limit`` in the past hour."""
    reqs = audit.where((F.col("event_type") == "api_access") & F.col("ip_address").isNotNull()) \
        .select("logged_at", "ip_address", "user_id")
    counted = trailing_counts(reqs, "ip_address", "logged_at", span_seconds, include_current=False)
    return counted.where(F.col("window_count") >= limit).select(
        "logged_at", "ip_address", "user_id", F.col("window_count").cast("long").alias("prior_requests"))


def tenant_usage(changes: DataFrame, tenants: DataFrame) -> DataFrame:
    """Running usage per tenant and resource from usage changes, floored at zero.

    With S_i the start value plus the first i deltas, the floored walk ends at
    S_n - min(0, min_i S_i).  Changes are summarised per (tenant, resource,
    day) - day sum and lowest running sum within the day - and days are then
    combined in order, so a very active tenant is split by day.
    """
    uniq = changes.dropDuplicates(["change_id"])
    start = tenants.select("tenant_id", F.explode_outer("usage").alias("resource", "u0")) \
        .where(F.col("resource").isNotNull())
    day = F.to_date("changed_at")
    w_day = Window.partitionBy("tenant_id", "resource", "_day").orderBy("changed_at", "change_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = uniq.withColumn("_day", day).withColumn("_run", F.sum("delta").over(w_day))
    days = within.groupBy("tenant_id", "resource", "_day").agg(
        F.sum("delta").alias("_sum"), F.min("_run").alias("_low"),
        F.count(F.lit(1)).alias("_n"), F.max("changed_at").alias("_last"))
    keys = days.select("tenant_id", "resource").unionByName(
        start.select("tenant_id", "resource")).distinct()
    w_key = Window.partitionBy("tenant_id", "resource").orderBy("_day")
    prior = F.coalesce(F.sum("_sum").over(w_key.rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0))
    day_rows = days.withColumn("_low_abs", prior + F.col("_low"))
    per_key = day_rows.groupBy("tenant_id", "resource").agg(
        F.sum("_sum").alias("_total"), F.min("_low_abs").alias("_lowest"),
        F.sum("_n").alias("changes"), F.max("_last").alias("last_activity"))
    out = keys.join(per_key, ["tenant_id", "resource"], "left").join(
        start, ["tenant_id", "resource"], "left")
    u0 = F.coalesce(F.col("u0"), F.lit(0))
    total = u0 + F.coalesce(F.col("_total"), F.lit(0))
    lowest = F.least(u0, u0 + F.coalesce(F.col("_lowest"), F.lit(0)))
    usage = total - F.least(F.lit(0), lowest)
    return out.select("tenant_id", "resource", usage.cast("long").alias("usage"),
                      F.coalesce("changes", F.lit(0)).cast("long").alias("changes"),
                      "last_activity")


# Quota resources every tenant is checked against.
QUOTA_RESOURCES = ("podcasts", "episodes", "api_calls_per_hour", "storage_gb", "users")


def quota_utilization(tenants: DataFrame, usage: DataFrame) -> DataFrame:
    """Per tenant and quota resource: quota, usage, percent used, one more allowed."""
    resources = F.array(*[F.lit(r) for r in QUOTA_RESOURCES])
    pairs = tenants.select("tenant_id", "status", "quotas", "usage",
                           F.explode(resources).alias("resource"))
    joined = pairs.join(usage.select("tenant_id", "resource", F.col("usage").alias("_tracked")),
                        ["tenant_id", "resource"], "left")
    quota = F.when(F.col("quotas").isNull(), F.lit(None)).otherwise(
        F.try_element_at(F.col("quotas"), F.col("resource")))
    used = F.coalesce(F.col("_tracked"), F.try_element_at(F.col("usage"), F.col("resource")),
                      F.lit(0)).cast("long")
    pct = F.when(quota > 0, round_half_up(used.cast("double") * 100.0 / quota.cast("double"), 2))
    allowed = (F.coalesce(F.col("status") == "active", F.lit(False))
               & F.coalesce((quota == -1) | (used + 1 <= quota), F.lit(False)))
    return joined.select("tenant_id", "resource", quota.cast("long").alias("quota"),
                         used.alias("usage"), pct.alias("utilization_pct"), allowed.alias("allowed"))


# Price of processed bytes, in dollars per tebibyte.
DOLLARS_PER_TIB = 5.0


def query_log_report(log: DataFrame) -> DataFrame:
    """One-row summary of the query log."""
    n = F.count(F.lit(1))
    return log.agg(
        n.alias("total_queries"), F.sum("bytes_processed").alias("total_bytes_processed"),
        F.sum("execution_time").alias("total_execution_time"),
        F.try_divide(F.sum("execution_time"), n).alias("avg_execution_time"),
        F.try_divide(F.sum("bytes_processed"), n).alias("avg_bytes_processed"),
        F.try_divide(F.count_if(F.col("cache_hit")), n).alias("cache_hit_rate"),
        (F.sum("bytes_processed") / F.lit(float(1024 ** 4)) * DOLLARS_PER_TIB)
        .alias("estimated_cost_usd"))


def query_log_top(log: DataFrame, n: int = 5) -> DataFrame:
    """The n slowest and the n most data-hungry jobs."""
    cols = ["job_id", "query_hash", "execution_time", "bytes_processed"]
    slow = top_n(log.where(F.col("execution_time").isNotNull()).select(*cols),
                 [F.desc("execution_time"), F.asc("job_id")], n)
    large = top_n(log.select(*cols), [F.desc("bytes_processed"), F.asc("job_id")], n)

    def ranked(df: DataFrame, name: str, order: Sequence[Column]) -> DataFrame:
        w = Window.orderBy(*order)
        return df.select(F.lit(name).alias("list"), F.row_number().over(w).alias("rank"), *cols)
    return ranked(slow, "slowest", [F.desc("execution_time"), F.asc("job_id")]).unionByName(
        ranked(large, "largest", [F.desc("bytes_processed"), F.asc("job_id")]))


# Keyword weights of the query complexity score (substring tests, lower case).
KEYWORD_WEIGHTS = {
    "select": 1, "from": 1, "where": 1, "limit": 1,
    "join": 2, "group by": 2, "order by": 2, "having": 2,
    "window": 3, "partition": 3, "recursive": 3, "pivot": 3, "unpivot": 3,
    "array": 4, "struct": 4, "nested": 4, "ml.": 4, "regexp": 4,
}


def query_log_flags(log: DataFrame) -> DataFrame:
    """Keyword complexity level and six advice flags per distinct query text."""
    texts = latest_per_key(log.select("query_hash", "query_text", "logged_at"),
                           ["query_hash"], ["logged_at"])
    t = F.lower(F.col("query_text"))

    def has(word: str) -> Column:
        return F.contains(t, F.lit(word))
    score = F.lit(0)
    for word, weight in KEYWORD_WEIGHTS.items():
        score = score + F.when(has(word), weight).otherwise(0)
    level = (F.when(score <= 5, "simple").when(score <= 15, "medium")
             .when(score <= 25, "complex").otherwise("very_complex"))
    return texts.select(
        "query_hash", score.cast("int").alias("score"), level.alias("level"),
        has("select *").alias("select_star"),
        (~has("where") & has("from")).alias("no_where"),
        (has("order by") & ~has("limit")).alias("order_without_limit"),
        (has("group by") & has("having")).alias("having_filter"),
        has("join").alias("has_join"),
        (~(has("_table_suffix") | has("date(") | has("timestamp("))).alias("no_partition_hint"))


def latency_report(calls: DataFrame) -> DataFrame:
    """Per model and component: latency statistics with p95, throughput and advice flags."""
    n = F.count(F.lit(1))
    grouped = calls.groupBy("model_name", "component").agg(
        n.alias("calls"), F.avg("latency_ms").alias("avg_latency_ms"),
        F.min("latency_ms").alias("min_latency_ms"), F.max("latency_ms").alias("max_latency_ms"),
        F.avg(F.try_divide(F.col("batch_size"), F.col("latency_ms") / 1000.0)).alias("avg_throughput_rps"),
        F.avg("memory_mb").alias("avg_memory_mb"),
        (F.count_if(F.col("success")) / n).alias("success_rate"),
        (F.count_if(F.col("cache_hit")) / n).alias("cache_hit_rate"),
        (F.count_if(F.col("batch_size") == 1) / n).alias("single_call_share"))
    p95 = exact_percentiles(calls, ["model_name", "component"], "latency_ms", [0.95],
                            ["p95_latency_ms"]).drop("n")
    keys = grouped["model_name"].eqNullSafe(p95["model_name"]) \
        & grouped["component"].eqNullSafe(p95["component"])
    grouped = grouped.join(p95, keys, "left").select(
        grouped["model_name"], grouped["component"], "calls", "avg_latency_ms", "min_latency_ms",
        "max_latency_ms", "p95_latency_ms", "avg_throughput_rps", "avg_memory_mb",
        "success_rate", "cache_hit_rate", "single_call_share")
    return grouped.select(
        "*", (F.col("avg_latency_ms") > 100).alias("slow"),
        (F.col("cache_hit_rate") < 0.5).alias("low_cache"),
        (F.col("single_call_share") > 0.8).alias("mostly_single"))


def metric_regressions(calls: DataFrame, baseline_before: str = "2024-03-01") -> DataFrame:
    """Days whose mean latency per model exceeds the baseline mean plus two deviations."""
    daily = calls.groupBy("model_name", F.to_date("started_at").alias("day")).agg(
        F.avg("latency_ms").alias("value"))
    cut = F.lit(baseline_before).cast("date")
    base = daily.where(F.col("day") < cut).groupBy("model_name").agg(
        (F.avg("value") + 2 * F.coalesce(F.stddev_samp("value"), F.lit(0.0))).alias("threshold"))
    current = daily.where(F.col("day") >= cut)
    return current.join(base, "model_name").select(
        "model_name", "day", "value", "threshold",
        (F.col("value") > F.col("threshold")).alias("regression"))


def encrypt_columns(df: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """Replace ``cols`` by base64 AES-GCM ciphertext (random IV per value); NULL stays NULL."""
    out = df
    for c in cols:
        out = out.withColumn(c, F.base64(F.aes_encrypt(F.col(c).cast("binary"), F.lit(key),
                                                       F.lit("GCM"))))
    return out


def decrypt_columns(df: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """Restore ``cols`` encrypted by ``encrypt_columns``; a wrong key gives NULL."""
    out = df
    for c in cols:
        out = out.withColumn(c, F.try_aes_decrypt(F.unbase64(F.col(c)), F.lit(key), F.lit("GCM"))
                             .cast("string"))
    return out
