"""Exact percentiles match a full sort, in small, large and tied groups."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from podlens.operators.percentiles import exact_percentiles


def test_large_groups_match_numpy(spark):
    df = spark.range(200_000).select(
        (F.col("id") % 2).cast("string").alias("g"),
        F.when(F.col("id") % 7 == 0, F.lit(5.0)).otherwise(F.rand(11) * 100).alias("v"))
    df = df.unionByName(spark.createDataFrame([(None, 1.0), (None, 3.0), ("0", None)],
                                              "g string, v double"))
    got = {r.g: (r.n, r.p50, r.p95, r.p99) for r in
           exact_percentiles(df, ["g"], "v", [0.5, 0.95, 0.99], ["p50", "p95", "p99"]).collect()}
    rows = df.where(F.col("v").isNotNull()).collect()
    for g in ("0", "1", None):
        values = np.array([r.v for r in rows if r.g == g])
        want = np.percentile(values, [50, 95, 99])
        n, *ps = got[g]
        assert n == len(values)
        assert np.allclose(ps, want, rtol=0, atol=1e-9)


def test_small_and_tied_groups_without_keys_too(spark):
    values = [3.0] * 5000 + [1.0, 2.0, 9.5]
    df = spark.createDataFrame([("tied", v) for v in values] + [("one", 4.0), ("two", 1.0), ("two", 2.0), ("none", None)], "g string, v double")
    got = {r.g: tuple(r)[1:] for r in exact_percentiles(df, ["g"], "v", [0.0, 0.5, 1.0], ["low", "mid", "high"]).collect()}
    assert got == {"tied": (5003, 1.0, 3.0, 9.5), "one": (1, 4.0, 4.0, 4.0), "two": (2, 1.0, 1.5, 2.0)}
    whole = exact_percentiles(df.where("g <> 'tied'"), [], "v", [0.5], ["mid"])
    assert [tuple(r) for r in whole.collect()] == [(3, 2.0)]
