"""Type-2 history replays: changes, untracked changes, NULLs, vanished keys, idempotence."""

from __future__ import annotations

import datetime as dt

from podlens.operators.history import replay_history

T0 = dt.datetime(2024, 1, 1)


def _loads(spark, rows):
    return spark.createDataFrame(rows, "k string, a string, b string, t timestamp")


def _versions(df):
    rows = [(r.k, r.a, r.b, r.valid_from, r.valid_to, r.is_current, r.change_type)
            for r in df.collect()]
    return sorted(rows, key=lambda v: (v[0], v[3]))


def test_tracked_change_closes_version_and_untracked_does_not(spark):
    h = dt.timedelta(hours=1)
    loads = _loads(spark, [
        ("p1", "x", "u1", T0), ("p1", "x", "u2", T0 + h),     # untracked b changes: no version
        ("p1", "y", "u3", T0 + 2 * h),                          # tracked a changes
        ("p2", None, "v", T0), ("p2", "z", "v", T0 + h),        # NULL to value is a change
        ("p3", "q", "w", T0),                                   # vanishes later: stays open
    ])
    out = replay_history(loads, "k", "t", ["a"], ["k", "a", "b"])
    assert _versions(out) == [
        ("p1", "x", "u1", T0, T0 + 2 * h, False, "INSERT"),
        ("p1", "y", "u3", T0 + 2 * h, None, True, "UPDATE"),
        ("p2", None, "v", T0, T0 + h, False, "INSERT"),
        ("p2", "z", "v", T0 + h, None, True, "UPDATE"),
        ("p3", "q", "w", T0, None, True, "INSERT"),
    ]


def test_incremental_replay_equals_full_replay_and_is_idempotent(spark):
    h = dt.timedelta(hours=1)
    first = [("p1", "x", "u", T0), ("p2", "m", "u", T0)]
    second = [("p1", "y", "u", T0 + h), ("p2", "m", "u", T0 + h), ("p3", "n", "u", T0 + h)]
    full = replay_history(_loads(spark, first + second), "k", "t", ["a"], ["k", "a", "b"])
    stored = replay_history(_loads(spark, first), "k", "t", ["a"], ["k", "a", "b"])
    step = replay_history(_loads(spark, second), "k", "t", ["a"], ["k", "a", "b"], history=stored)
    assert _versions(step) == _versions(full)
    again = replay_history(_loads(spark, first + second), "k", "t", ["a"], ["k", "a", "b"],
                           history=step)
    assert _versions(again) == _versions(full)
    open_versions = [v for v in _versions(again) if v[4] is None]
    assert sorted(v[0] for v in open_versions) == ["p1", "p2", "p3"]
