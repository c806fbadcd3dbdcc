"""Jobs over the event fact: audiences, unusual days, cohorts, drop-off, churn and the dashboard table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podlens.jobs import AS_OF
from podlens.jobs.warehouse import models
from podlens.models import churn
from podlens.plans import dashboard
from podlens.plans import listening as ls
from podlens.plans import warehouse as wh
from podlens.session import run_dir, state_dir
from podlens.sources.tables import Sources

#: Churn is scored two weeks before the end of the tables, so that outcomes are known.
CHURN_AS_OF = "2024-03-18 00:00:00"


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir)["fct_listening_events"]


def _time(text: str):
    return F.lit(text).cast("timestamp")


def podcast_audience_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    return ls.podcast_audience_overlap(_fact(spark, source_dir))


def podcast_listening_anomalies(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """All days with their status; spikes and drops are also written to an alert table."""
    root = run_dir(spark, "listening_anomalies")
    ls.podcast_listening_anomalies(_fact(spark, source_dir), _time(as_of)).write.parquet(f"{root}/days")
    days = spark.read.parquet(f"{root}/days")
    days.where("status != 'normal'").write.parquet(f"{root}/alerts")
    return days


def listener_retention_cohorts(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    return ls.listener_retention_cohorts(_fact(spark, source_dir), _time(as_of))


def episode_dropoff_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return ls.episode_dropoff_curve(_fact(spark, source_dir))


def category_listening_history(spark: SparkSession, source_dir: str) -> DataFrame:
    history = wh.podcast_history_scd2(wh.stage_podcasts(Sources(spark, source_dir).rss_feeds))
    return ls.category_listening_history(_fact(spark, source_dir), history)


def mention_listening_impact(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    built = models(spark, source_dir)
    return ls.mention_listening_impact(built["fct_listening_events"], built["dim_podcast"],
                                       Sources(spark, source_dir).social_mentions, _time(as_of))


def refresh_dashboard_metrics(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Bring the folder's stored dashboard table up to date and return it."""
    return dashboard.refresh_dashboard(spark, Sources(spark, source_dir).listening_events, state_dir(spark, "dashboard", source_dir), as_of)


def latest_metrics(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Fresh metrics of the stored dashboard table, which is built if there is none yet."""
    stored = dashboard.read_dashboard(spark, state_dir(spark, "dashboard", source_dir))
    return dashboard.latest_metrics(refresh_dashboard_metrics(spark, source_dir, as_of) if stored is None else stored, as_of)


def predict_churn(spark: SparkSession, source_dir: str, as_of: str = CHURN_AS_OF, model_dir: str | None = None) -> DataFrame:
    """Score the listeners active at ``as_of`` with the saved model, and write the scores.

    A model is trained only where none is saved, from events before ``as_of``.
    """
    root = run_dir(spark, "churn")
    churn.daily_activity(_fact(spark, source_dir)).write.parquet(f"{root}/activity")
    activity = spark.read.parquet(f"{root}/activity")
    path = model_dir or f"{state_dir(spark, 'churn_model', source_dir)}/{as_of[:10]}"
    if churn.saved_model(spark, path) is None:
        past = activity.where(F.col("day") < F.to_date(_time(as_of)))
        times = [_time(as_of) - F.make_dt_interval(F.lit(age)) for age in churn.EXAMPLE_AGES]
        churn.save_model(spark, churn.fit_churn(churn.churn_examples(past, times)), path)
    scores = churn.churn_scores(churn.saved_model(spark, path), churn.churn_examples(activity, [_time(as_of)]))
    scores.write.parquet(f"{root}/scores")
    return spark.read.parquet(f"{root}/scores")
