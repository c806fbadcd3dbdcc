"""Log rules: failure blocks, rate limits, floored usage, quotas, encryption round trip."""

from __future__ import annotations

import datetime as dt

from podlens.plans import oplogs as ol

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)
MIN = dt.timedelta(minutes=1)
AUDIT = ("logged_at timestamp, event_type string, user_id string, tenant_id string, "
         "ip_address string, user_agent string, severity string, session_id string, "
         "details map<string,string>")


def _audit(spark, rows):
    return spark.createDataFrame(
        [(t, e, "u", "tn", ip, None, None, None, None) for t, e, ip in rows], AUDIT)


def test_fifth_failure_within_the_hour_blocks(spark):
    rows = [(T0 + i * 10 * MIN, "failed_auth", "10.0.0.1") for i in range(4)]
    rows += [(T0 + 60 * MIN, "failed_auth", "10.0.0.1")]       # first one is exactly 1 h older
    rows += [(T0 + 61 * MIN, "failed_auth", "10.0.0.1")]       # 5 within (t - 1 h, t]
    rows += [(T0 + 62 * MIN, "login", "10.0.0.1")]
    rows += [(T0 + i * MIN, "failed_auth", "10.0.0.2") for i in range(4)]  # only four
    blocks = ol.failed_auth_blocks(_audit(spark, rows)).collect()
    assert [(b.ip_address, b.blocked_at, b.failures, b.failures_in_window, b.events_after_block)
            for b in blocks] == [("10.0.0.1", T0 + 61 * MIN, 6, 5, 2)]


def test_rate_limit_counts_only_strictly_earlier_requests(spark):
    rows = [(T0 + dt.timedelta(seconds=10 * i), "api_access", "10.0.0.9") for i in range(100)]
    rows += [(T0 + dt.timedelta(seconds=999), "api_access", "10.0.0.9")] * 2
    out = ol.rate_limit_breaches(_audit(spark, rows)).collect()
    assert [r.prior_requests for r in out] == [100, 100]


def test_trailing_counts_match_brute_force_across_buckets(spark):
    stamps = [T0 + dt.timedelta(minutes=7 * i + (i % 3)) for i in range(200)]
    df = spark.createDataFrame([("k", t) for t in stamps], "key string, t timestamp")
    got = sorted((r.t, r.window_count) for r in
                 ol.trailing_counts(df, "key", "t", 3600, include_current=True).collect())
    want = sorted((t, sum(1 for s in stamps if t - dt.timedelta(hours=1) < s <= t)) for t in stamps)
    assert got == want


def test_usage_is_floored_at_zero_after_every_change(spark):
    tenants = spark.createDataFrame(
        [("t1", "A", "a", "active", "free", {"episodes": 3}, {"episodes": 2}, T0)],
        "tenant_id string, name string, domain string, status string, tier string, "
        "quotas map<string,bigint>, usage map<string,bigint>, created_at timestamp")
    changes = spark.createDataFrame([
        ("c1", "t1", "episodes", -5, T0), ("c2", "t1", "episodes", 1, T0 + MIN),
        ("c2", "t1", "episodes", 1, T0 + MIN), ("c3", "t1", "episodes", 1, T0 + 2 * MIN + dt.timedelta(days=1)),
    ], "change_id string, tenant_id string, resource string, delta bigint, changed_at timestamp")
    usage = ol.tenant_usage(changes, tenants).collect()
    assert [(u.resource, u.usage, u.changes) for u in usage] == [("episodes", 2, 3)]
    quota = {r.resource: r for r in ol.quota_utilization(tenants, ol.tenant_usage(changes, tenants))
             .collect()}
    assert quota["episodes"].utilization_pct == 66.67 and quota["episodes"].allowed
    assert quota["podcasts"].quota is None and not quota["podcasts"].allowed


def test_encryption_round_trip_and_wrong_key(spark):
    # made-up addresses and key for the test
    df = spark.createDataFrame([("u1", "192.0.2.1"), (None, "198.51.100.7")],
                               "user_id string, ip_address string")
    key, wrong = "k" * 32, "w" * 32
    enc = ol.encrypt_columns(df, ["user_id", "ip_address"], key)
    assert [r.user_id for r in enc.collect()][1] is None
    assert all(r.ip_address not in ("192.0.2.1", "198.51.100.7") for r in enc.collect())
    back = ol.decrypt_columns(enc, ["user_id", "ip_address"], key).collect()
    assert [(r.user_id, r.ip_address) for r in back] == [("u1", "192.0.2.1"), (None, "198.51.100.7")]
    bad = ol.decrypt_columns(enc, ["user_id", "ip_address"], wrong).collect()
    assert all(r.ip_address is None for r in bad)
