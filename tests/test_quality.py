"""Each data test catches a deliberately broken row and passes clean rows."""

from __future__ import annotations

from podlens.operators import quality as q


def test_checks_catch_broken_rows(spark):
    df = spark.createDataFrame([("a", "play", 5.0), ("a", "Play", 101.0), (None, None, None)],
                               "id string, kind string, pct double")
    parent = spark.createDataFrame([("b",)], "id string")
    checks = [q.Check("not_null", "id"), q.Check("unique", "id"),
              q.Check("accepted_values", "kind", values=("play",)),
              q.Check("between", "pct", lo=0, hi=100),
              q.Check("relationships", "id", parent=parent, parent_field="id")]
    counts = {r.test: r.failing_rows for r in q.failure_counts("t", df, checks).collect()}
    assert counts == {"not_null:t.id": 1, "unique:t.id": 2, "accepted_values:t.kind": 1,
                      "between:t.pct": 1, "relationships:t.id": 2}
    assert q.unique(df, "id").count() == 2
    assert q.relationships(df, "id", parent, "id").count() == 2


def test_null_profile(spark):
    df = spark.createDataFrame([(None,), ("x",)], "c string")
    row = q.null_profile("t", df).first()
    assert (row.total_rows, row.null_rows, row.null_fraction, row.passes) == (2, 1, 0.5, False)
