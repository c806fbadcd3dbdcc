"""Models: dense indices, k-means laws, planted segments, recommendations, forecasts."""

from __future__ import annotations

import random
import threading

import pytest
from pyspark.sql import functions as F

from podlens.jobs import ml as jobs_ml
from podlens.models import features as ft


def test_dense_index_is_zero_based_byte_order(spark):
    ids = ["b", "a", "B", "c", "a", None]
    df = spark.createDataFrame([(i,) for i in ids], "id string").repartition(3)
    got = {r.id: r.idx for r in ft.dense_index(df, "id", "idx").collect()}
    assert got == {"B": 0, "a": 1, "b": 2, "c": 3}


def _planted(spark, n_per=20, seed=7):
    rnd = random.Random(seed)
    rows = []
    for c, centre in enumerate([0.1, 0.5, 0.9]):
        for i in range(n_per):
            vals = [min(1.0, max(0.0, centre + rnd.gauss(0, 0.02))) for _ in ft.USER_FEATURES]
            rows.append((f"u{c}_{i}", *vals))
    schema = "user_id string, " + ", ".join(f"{c} double" for c in ft.USER_FEATURES)
    return spark.createDataFrame(rows, schema)


def test_missing_episode_number_counts_as_a_premiere(spark, sf001):
    episodes = jobs_ml.episode_training_set(spark, sf001)
    assert episodes.where("episode_number = 1 and is_premiere = 0").count() == 0
    assert episodes.where("is_premiere = 1").count() > 0


def test_tfidf_keeps_the_most_frequent_terms(spark, sf0001):
    sizes = {len(r.tfidf) for r in jobs_ml.episode_tfidf(spark, sf0001, terms=5).collect()}
    assert sizes == {5}


def test_user_features_copy_no_rows_to_count_values(spark):
    """Made-up listening of one user: 4 hours tie for the three peaks, and one event has no platform."""
    at = ["2024-01-01 20:00", "2024-01-01 09:00", "2024-01-02 02:00", "2024-01-06 01:00", "2024-01-06 01:30"]
    events = spark.createDataFrame([("u", f"e{i % 3}", None if i == 0 else f"p{i % 2}", t, 50.0) for i, t in enumerate(at)],
                                   "user_id string, episode_id string, platform string, t string, completion_percentage double") \
        .withColumn("event_timestamp", F.to_timestamp("t"))
    episodes = spark.createDataFrame([("e0", 1200, "a", "News"), ("e1", 1200, "b", "News")],
                                     "episode_id string, duration_seconds bigint, podcast_id string, category string")
    feats = ft.user_feature_table(events, episodes, "2024-02-01")
    assert "Expand" not in feats._jdf.queryExecution().toString()
    row = feats.first()
    assert (row.morning_listening, row.evening_listening, row.primary_platform_loyalty) == (1.0, 0.0, 0.5)
    assert row.platform_diversity == pytest.approx(2 / 3) and row.listening_frequency == pytest.approx(3 / 90)
    assert (row.content_diversity, row.episode_exploration, row.genre_diversity) == pytest.approx((2 / 5, 3 / 5, 1 / 10))
    assert row.weekend_listening == pytest.approx(2 / 5) and row.duration_consistency == pytest.approx(0.5)
