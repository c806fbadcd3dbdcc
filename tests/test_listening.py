"""Stored dashboard table, erasure, churn scores and the limits of the listening analyses."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from podlens.jobs import history, listening
from podlens.models import churn
from podlens.operators import tables
from podlens.plans import dashboard
from podlens.plans import listening as ls


def test_refreshes_read_only_new_loads(spark, tmp_path):
    schema = "tenant_id string, user_id string, event_timestamp timestamp, completion_percentage double, ingestion_timestamp timestamp"
    start = dt.datetime(2024, 1, 1)
    rows = [(f"t{i % 2}", f"u{i % 7}" if i % 5 else None, start + dt.timedelta(hours=i), i % 90 + 0.5 if i % 3 else None,
             start + dt.timedelta(hours=i + i % 4 * 9)) for i in range(1000)] + [("t9", None, None, 1.0, start)]
    events = spark.createDataFrame(rows, schema)
    for upto in ("2024-01-20 00:00:00", "2024-02-10 00:00:00", "2024-02-10 00:00:00"):
        arrived = events.where(F.col("ingestion_timestamp") < upto)
        found = dashboard.refresh_dashboard(spark, arrived, str(tmp_path / "kept"), upto)
    at_once = dashboard.refresh_dashboard(spark, arrived, str(tmp_path / "new"), upto)
    assert found.count() == 6 and found.exceptAll(at_once).isEmpty() and at_once.exceptAll(found).isEmpty()
    end = dt.datetime(2024, 2, 10)
    users = {r[1] for r in rows if r[0] == "t1" and r[2] and end - dt.timedelta(30) <= r[2] < end and r[4] < end and r[1]}
    assert found.where("tenant_id = 't1' and metric_name = 'unique_users'").first().metric_value == len(users)
    assert dashboard.latest_metrics(found, upto).count() == 6 and dashboard.latest_metrics(found, "2024-02-10 02:00:00").isEmpty()


def test_erased_users_are_gone_everywhere(spark, tmp_path):
    """Users, addresses and messages are made up for the test."""
    root = str(tmp_path)
    people = spark.createDataFrame([("ann",), ("Ann",), (None,), ("ann",), ("bob",)], "user_id string")
    messages = [("ann", "{}"), ("bob", '{"user_id": "ann"}'), (None, '{"user_id": "ann"}'), (None, '{"user_id": "ann", "x'), ("bob", "no")]
    stored = {"listening_events": people, "fct_listening_events": people,
              "event_stream": spark.createDataFrame(messages, "key string, value string"),
              "audit_log": people.selectExpr("user_id", "'10.0.0.1' as ip_address", "'s' as session_id", "1 as n")}
    for name, rows in stored.items():
        tables.write_next(rows, f"{root}/{name}")
    requested = spark.createDataFrame([("ann",), ("ann",), (None,), ("eve",)], "user_id string")
    report = {r.table_name: tuple(r)[1:] for r in history.erase_users(requested, root).collect()}
    assert report == {"listening_events": (5, 2, 0, 3), "fct_listening_events": (5, 2, 0, 3), "event_stream": (5, 3, 0, 2), "audit_log": (5, 0, 2, 5)}
    audit = tables.read_latest(spark, f"{root}/audit_log")
    assert sorted((r.user_id or "", r.ip_address or "") for r in audit.collect()) == [
        ("", ""), ("", ""), ("", "10.0.0.1"), ("Ann", "10.0.0.1"), ("bob", "10.0.0.1")]
    assert all(r.rows_deleted == r.rows_anonymized == 0 for r in history.erase_users(requested, root).collect())
    assert tables.versions(spark, f"{root}/listening_events") == [1, 2]


def test_later_events_change_no_churn_score(spark, sf001):
    events = listening._fact(spark, sf001)
    at = F.lit("2024-03-18").cast("timestamp")
    activity = churn.daily_activity(events).persist()
    model = churn.fit_churn(churn.churn_examples(activity.where("day < '2024-03-18'"), [at - F.expr("interval 14 days"), at - F.expr("interval 28 days")]))
    whole = churn.churn_scores(model, churn.churn_examples(activity, [at])).persist()
    cut = churn.churn_scores(model, churn.churn_examples(activity.where("day < '2024-03-18'"), [at]))
    assert whole.drop("churned").exceptAll(cut.drop("churned")).isEmpty() and cut.where("not churned").isEmpty()
    sides = whole.where("churned").alias("a").join(whole.where("not churned").alias("b"))  # few users, so all pairs are fine here
    order = F.when(F.col("a.churn_probability") > F.col("b.churn_probability"), 1.0).when(
        F.col("a.churn_probability") == F.col("b.churn_probability"), 0.5).otherwise(0.0)
    assert sides.agg(F.avg(order)).first()[0] >= 0.75


def test_the_saved_churn_model_scores_alike(spark, sf0001, tmp_path):
    first = {tuple(r) for r in listening.predict_churn(spark, sf0001, model_dir=str(tmp_path / "m")).collect()}
    assert first == {tuple(r) for r in listening.predict_churn(spark, sf0001, model_dir=str(tmp_path / "m")).collect()}


def test_a_day_on_the_limit_is_normal(spark):
    """With equal days before it the deviation is 0, so an equal day lies exactly on the limit."""
    first = dt.datetime(2024, 2, 1)
    for last, status in ((0, "normal"), (30, "spike")):
        counts = [1] * 28 + [1 + last]
        rows = [("p", first + dt.timedelta(days=d, seconds=i)) for d, n in enumerate(counts) for i in range(n)]
        days = ls.podcast_listening_anomalies(spark.createDataFrame(rows, "podcast_id string, event_timestamp timestamp"),
                                              F.lit("2024-04-01").cast("timestamp")).collect()
        assert {r.metric_date.isoformat(): r.status for r in days}["2024-02-29"] == status
    assert len(days) == 32 and days[-1].events == 0


@pytest.mark.parametrize("portion", [3, 200])
def test_listeners_of_many_podcasts_are_counted_once(spark, monkeypatch, portion):
    monkeypatch.setattr(ls, "PORTION", portion)
    rows = [("all", f"p{i:02}") for i in range(20)] * 2 + [("u", "p00"), ("u", "p01"), ("v", "p00"), (None, "p03"), ("w", None)]
    found = ls.podcast_audience_overlap(spark.createDataFrame(rows, "user_id string, podcast_id string")).collect()
    assert len(found) == 200
    assert [(r.other_podcast_id, r.shared_listeners, r.overlap) for r in found if r.podcast_id == "p00"][0] == ("p01", 2, 2 / 3)


def test_events_keep_the_category_of_their_time(spark):
    day = dt.datetime(2024, 1, 10)
    history = spark.createDataFrame([("a", day, "Tech"), ("a", day + dt.timedelta(5), "Arts")],
                                    "podcast_id string, valid_from timestamp, category string")
    events = [("a", "u1", day - dt.timedelta(3), 0.2), ("a", "u1", day + dt.timedelta(1), None), ("a", "u2", day + dt.timedelta(5), 0.6),
              ("b", None, day, 1.0), (None, "u3", day, 1.0), ("a", "u3", None, 1.0)]
    fact = spark.createDataFrame(events, "podcast_id string, user_id string, event_timestamp timestamp, completion_fraction double")
    found = {r.category: tuple(r)[2:] for r in ls.category_listening_history(fact, history).collect()}
    assert found == {"Tech": (2, 1, 1, 0.2, 2), "Arts": (1, 1, 1, 0.6, 0), None: (1, 0, 1, 1.0, 0)}


def test_listening_that_follows_mentions_a_day_later(spark):
    """Mentions and events are made up for the test."""
    start, mentions, events = dt.datetime(2024, 1, 2), [], []
    for d in range(90):
        mentions += [(f"m{d}-{i}", "my_show", start + dt.timedelta(d)) for i in range(d * 7 % 5)]
        events += [("p", start + dt.timedelta(d + 1, 60))] * (2 * (d * 7 % 5) + 1)
    podcasts = spark.createDataFrame([("p", "My Show"), ("q", "Other")], "podcast_id string, podcast_title string")
    told = spark.createDataFrame(mentions + mentions[:9], "mention_id string, podcast_id string, mention_timestamp timestamp")
    fact = spark.createDataFrame(events, "podcast_id string, event_timestamp timestamp")
    found = {r.lag_days: r for r in ls.mention_listening_impact(fact, podcasts, told, F.lit("2024-04-01").cast("timestamp")).collect()}
    assert sorted(found) == list(range(8)) and found[1].correlation == 1.0 and found[0].correlation < 0.9
    assert found[0].mentions == len(mentions)


def test_pairs_of_podcasts_hold_numbers_only(spark, monkeypatch):
    pairs, one = [], ls.top_n_per_group
    monkeypatch.setattr(ls, "top_n_per_group", lambda rows, *a: pairs.append(rows) or one(rows, *a))
    rows = [(user, podcast) for user in ("u1", "u2") for podcast in ("pa", "pb", "pc")] + [("u3", "pa"), ("u3", None), (None, "pb")]
    found = ls.podcast_audience_overlap(spark.createDataFrame(rows * 2, "user_id string, podcast_id string")).collect()
    assert "string" not in dict(pairs[0].dtypes).values()
    assert sorted(map(tuple, found)) == [
        ("pa", 1, "pb", 2, 2 / 3), ("pa", 2, "pc", 2, 2 / 3), ("pb", 1, "pc", 2, 1.0), ("pb", 2, "pa", 2, 2 / 3),
        ("pc", 1, "pb", 2, 1.0), ("pc", 2, "pa", 2, 2 / 3)]
