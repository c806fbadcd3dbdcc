"""The stored warehouse equals one build of all rows that have arrived, after late, changed and repeated loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from podlens.jobs import AS_OF, refresh
from podlens.operators import day_tables, tables
from podlens.plans import refresh as rf
from podlens.plans import reports as rp
from podlens.plans import warehouse as wh
from podlens.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1)


def _table(spark, name, rows):
    """A raw table of made-up rows; columns that they don't name are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)


def _feed(hour, url="a", title="One", category="Tech"):
    return {"feed_url": url, "title": title, "raw_content": f"<category>{category}</category>", "source_type": "rss",
            "ingestion_timestamp": T0 + dt.timedelta(hours=hour)}


def _episode(hour, name, seconds=600, url="a"):
    return {"episode_id": name, "feed_url": url, "title": name, "duration_seconds": seconds,
            "ingestion_timestamp": T0 + dt.timedelta(hours=hour)}


def _event(hour, name, day, episode="e1", done=50.0):
    return {"event_id": name, "user_id": f"u{name}", "episode_id": episode, "event_type": "play", "completion_percentage": done,
            "event_timestamp": None if day is None else T0 + dt.timedelta(days=day), "ingestion_timestamp": T0 + dt.timedelta(hours=hour)}


#: Feeds, episodes and events of each load, made up for the test.
LOADS = [
    ([_feed(1)], [_episode(1, "e1")], [_event(1, "x", 0), _event(1, "y", 1), _event(1, "z", 2, "e2"), _event(1, "w", None), _event(1, None, 5)]),
    # e2 arrives after its event; y moves to another day and leaves its own empty; x comes again, older than stored
    ([_feed(2, "b", "Two")], [_episode(2, "e2", 4000, "b")], [_event(2, "y", 3, done=90.0), _event(0, "x", 4)]),
    ([_feed(3, category="Arts")], [_episode(3, "e1", 2000)], []),  # the podcast and the episode's duration change
]
REPORTS = [
    {"fct_listening_events": (4, 0, 0), "dim_podcast_current": (1, 0, 0), "podcast_snapshot": (1, 0, 0), "dim_episodes": (1, 0, 0),
     "podcast_performance": (1, 0, 0)},
    {"fct_listening_events": (0, 2, 2), "dim_podcast_current": (1, 0, 1), "podcast_snapshot": (1, 0, 1), "dim_episodes": (1, 0, 1),
     "podcast_performance": (1, 1, 0)},
    {"fct_listening_events": (0, 3, 1), "dim_podcast_current": (0, 1, 1), "podcast_snapshot": (1, 1, 1), "dim_episodes": (0, 1, 1),
     "podcast_performance": (0, 1, 1)},
]


def _raw(spark, loads):
    return [_table(spark, name, [row for load in loads for row in load[i]])
            for i, name in enumerate(("rss_feeds", "rss_episodes", "listening_events"))]


def _counts(report):
    return {r.table_name: (r.inserted, r.updated, r.unchanged) for r in report.collect()}


def _assert_equals_one_build(spark, root, loads):
    raw = _raw(spark, loads)
    want = wh.build(*raw, AS_OF)
    want = {name: want["dim_podcast" if name == "dim_podcast_current" else name] for name in refresh.KEYS if name != "podcast_snapshot"}
    want["podcast_snapshot"] = wh.podcast_snapshot(wh.stage_podcasts(raw[0]))
    for name, stored in refresh.read_warehouse(spark, root).items():
        stored = stored.select(want[name].columns)
        assert stored.exceptAll(want[name]).isEmpty() and want[name].exceptAll(stored).isEmpty(), name
    rollup = refresh.dashboard_reports(spark, root)["daily_podcast_metrics"]
    assert sorted(rollup.collect()) == sorted(rp.daily_podcast_metrics(want["fct_listening_events"]).collect())


def test_late_and_changed_rows_mend_what_is_stored(spark, tmp_path):
    root = str(tmp_path)
    for number, load in enumerate(LOADS):
        assert _counts(refresh.refresh_warehouse(*_raw(spark, [load]), root)) == REPORTS[number]
    _assert_equals_one_build(spark, root, LOADS)
    assert refresh.read_tests(spark, root).count() == 46
    for again in (LOADS[:1], [([], [], [])]):  # an old load again, and an empty one
        assert all(found[:2] == (0, 0) for found in _counts(refresh.refresh_warehouse(*_raw(spark, again), root)).values())
    _assert_equals_one_build(spark, root, LOADS)


def test_a_failed_refresh_is_completed_by_the_next(spark, tmp_path, monkeypatch):
    root, write = str(tmp_path), tables.write_next
    refresh.refresh_warehouse(*_raw(spark, LOADS[:1]), root)

    def fail(rows, path, *args):
        if path.endswith("dim_podcast_current"):
            raise OSError("made up: the store is full")
        return write(rows, path, *args)

    monkeypatch.setattr(tables, "write_next", fail)
    with pytest.raises(OSError):
        refresh.refresh_warehouse(*_raw(spark, LOADS[1:]), root)
    monkeypatch.undo()
    refresh.refresh_warehouse(*_raw(spark, LOADS[1:]), root)
    _assert_equals_one_build(spark, root, LOADS)


def test_only_touched_days_are_written_and_followed(spark, tmp_path):
    table, sums = f"{tmp_path}/table", f"{tmp_path}/sums"

    def rows(*pairs):
        return spark.createDataFrame(pairs, "day string, n int")

    def total(part):
        return part.groupBy("day").agg(F.sum("n").alias("n"))

    assert day_tables.read(spark, table) is None and day_tables.follow(spark, table, sums, total) == []
    day_tables.replace_days(rows(("2024-01-01", 1), ("2024-01-01", 2), ("2024-01-02", 5), ("none", 7)), [], table)
    assert day_tables.follow(spark, table, sums, total) == ["2024-01-01", "2024-01-02", "none"]
    before = day_tables.read(spark, table)
    day_tables.replace_days(rows(("2024-01-03", 9)), ["2024-01-02", "2024-01-03"], table)
    assert day_tables.follow(spark, table, sums, total) == ["2024-01-02", "2024-01-03"]
    assert sorted((r.day, r.n) for r in day_tables.read(spark, sums).collect()) == [("2024-01-01", 3), ("2024-01-03", 9), ("none", 7)]
    assert before.count() == 4 and day_tables.count_rows(spark, table) == 4
    day_tables.replace_days(rows().limit(0), ["2024-01-01", "2024-01-03", "none"], table)
    assert len(day_tables.follow(spark, table, sums, total)) == 3 and day_tables.read(spark, sums) is None


def test_changes_are_counted_from_keys_and_hashes(spark):
    def stored(*rows):
        return tables.store(spark.createDataFrame(rows, "id int, a string, b string, c double"), "compared")

    before = stored((1, "x", None, 0.5), (2, "x", None, 0.5), (3, "ab", "c", None), (4, None, None, None))
    after = stored((1, "x", None, 0.5), (2, None, "x", 0.5), (3, "a", "bc", None), (4, None, None, None), (5, "x", "y", 1.0))
    counted = rf.count_changes(before, after, ["id"], ["a", "b", "c"])
    assert tuple(counted.first()) == (1, 2, 2)
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    assert "xxhash64" in plan and "struct(a" not in plan.replace("named_struct(a", "struct(a")


def test_events_are_shuffled_by_day_without_what_follows_from_them(spark, tmp_path, monkeypatch):
    sent, one = [], day_tables.replace_days
    monkeypatch.setattr(day_tables, "replace_days", lambda rows, *a: sent.extend(rows.columns) or one(rows, *a))
    events = wh.stage_events(_table(spark, "listening_events", [_event(1, "a", 0), _event(1, "b", None, done=None)]))
    episodes = spark.createDataFrame([("e1", "k1", "p1", 600)], "episode_id string, episode_key string, podcast_id string, duration_seconds bigint")
    rf.merge_events(events, episodes, f"{tmp_path}/fact")
    assert not {"completion_fraction", "platform_weight", "engagement_score"} & set(sent)
    stored = day_tables.read(spark, f"{tmp_path}/fact").select(*wh.FACT_COLUMNS)
    assert sorted(map(str, stored.collect())) == sorted(map(str, wh.build_fact_rows(events, episodes).collect()))
