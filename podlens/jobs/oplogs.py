"""Operational-log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podlens.plans import oplogs as ol
from podlens.sources.tables import Sources

PROTECTED = ("user_id", "ip_address")


def audit_severity(spark, source_dir):
    return ol.audit_severity(Sources(spark, source_dir).audit_log)


def failed_auth_blocks(spark, source_dir):
    return ol.failed_auth_blocks(Sources(spark, source_dir).audit_log)


def rate_limit_breaches(spark, source_dir):
    return ol.rate_limit_breaches(Sources(spark, source_dir).audit_log)


def tenant_usage(spark, source_dir):
    src = Sources(spark, source_dir)
    return ol.tenant_usage(src.usage_changes, src.tenants)


def quota_utilization(spark, source_dir):
    src = Sources(spark, source_dir)
    return ol.quota_utilization(src.tenants, ol.tenant_usage(src.usage_changes, src.tenants))


def query_log_report(spark, source_dir):
    return ol.query_log_report(Sources(spark, source_dir).query_log)


def query_log_top(spark, source_dir):
    return ol.query_log_top(Sources(spark, source_dir).query_log)


def query_log_flags(spark, source_dir):
    return ol.query_log_flags(Sources(spark, source_dir).query_log)


def latency_report(spark, source_dir):
    return ol.latency_report(Sources(spark, source_dir).model_calls)


def metric_regressions(spark, source_dir):
    return ol.metric_regressions(Sources(spark, source_dir).model_calls)


def encrypt_columns(spark: SparkSession, source_dir: str, key: str) -> DataFrame:
    audit = Sources(spark, source_dir).audit_log.select(
        "logged_at", "event_type", "user_id", "ip_address", "tenant_id")
    return ol.encrypt_columns(audit, PROTECTED, key)


def decrypt_columns(spark: SparkSession, encrypted: DataFrame, key: str) -> DataFrame:
    return ol.decrypt_columns(encrypted, PROTECTED, key)


def blocked_address_events(spark, source_dir):
    """Audit rows of blocked addresses from their block time on."""
    audit = Sources(spark, source_dir).audit_log
    flagged = ol.flag_blocked_events(audit, ol.failed_auth_blocks(audit))
    return flagged.where("blocked").select("logged_at", "event_type", "user_id", "tenant_id",
                                            "ip_address", "severity")


def decrypt_columns_job(spark, source_dir, key: str):
    """Encrypt the protected audit fields, then restore them with the key."""
    return decrypt_columns(spark, encrypt_columns(spark, source_dir, key), key)
