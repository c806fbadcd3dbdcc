"""Column expressions: engagement scores, keys, trimming, lexicon and slugs."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from podlens.functions.scores import engagement_score, platform_weight_decimal, stream_engagement_score
from podlens.functions.text import lexicon_hits, lexicon_score, slug, surrogate_key, trim_ws, word_count
from podlens.functions.text import NEGATIVE_WORDS, POSITIVE_WORDS

# (completion %, seconds, weight, batch score, stream score) worked by hand.
WORKED = [
    (80.0, 3600, "1.00", 95.0, 95.0),
    (80.0, 3601, "0.90", 90.0, 100.0),
    (90.0, 1200, "1.10", 100.0, 95.0),
    (79.0, 4000, "1.00", 82.4, 82.4),
    (50.0, 1200, "1.00", 62.0, 62.0),
    (40.0, 1200, "1.00", 43.0, 49.0),
    (25.0, 1200, "1.00", 31.0, 31.0),
    (13.0, 1200, "1.05", 13.7, 13.0),
    (None, 1200, "1.00", None, 0.0),
]


@pytest.mark.parametrize("pct,seconds,weight,batch,stream", WORKED)
def test_engagement_scores(spark, pct, seconds, weight, batch, stream):
    df = spark.createDataFrame([(pct, seconds)], "p double, s long")
    row = df.select(
        engagement_score("p", "s", F.lit(weight).cast("decimal(5,2)")).alias("b"),
        stream_engagement_score("p", "s", F.lit(0), F.lit(0)).alias("st")).first()
    assert row["b"] == batch
    assert row["st"] == pytest.approx(stream)


def test_stream_score_missing_counters_take_the_cap(spark):
    df = spark.createDataFrame([(90.0, 1200, None, None)], "p double, s long, k int, r int")
    row = df.select(stream_engagement_score("p", "s", "k", "r").alias("v")).first()
    assert row["v"] == pytest.approx(90.0)  # 90 + 5 + 10 - 15


def test_platform_weights_are_exact_text(spark):
    df = spark.createDataFrame([("ios",), ("iOS",), ("android",), ("Android ",), ("web",),
                                (None,)], "p string")
    got = [float(r[0]) for r in df.select(platform_weight_decimal("p")).collect()]
    assert got == [1.10, 1.05, 1.00, 1.05, 0.90, 1.05]


def test_surrogate_key_matches_md5_with_null_sentinel(spark):
    df = spark.createDataFrame([("a", None)], "x string, y string")
    got = df.select(surrogate_key("x", "y")).first()[0]
    want = hashlib.md5(b"a-_dbt_utils_surrogate_key_null_").hexdigest()
    assert got == want


def test_trim_removes_any_whitespace(spark):
    df = spark.createDataFrame([("\t\t",), ("  Show \n",), (None,)], "t string")
    assert [r[0] for r in df.select(trim_ws("t")).collect()] == ["", "Show", None]


def test_lexicon_counts_each_word_once_as_substring(spark):
    df = spark.createDataFrame([("A badge, GREAT great",), ("",), (None,), ("bestow worst",)],
                               "t string")
    rows = df.select(lexicon_hits("t", POSITIVE_WORDS).alias("p"),
                     lexicon_hits("t", NEGATIVE_WORDS).alias("n"),
                     lexicon_score("t").alias("s")).collect()
    assert [(r.p, r.n, r.s) for r in rows] == [(1, 1, 0.5), (0, 0, 0.5), (0, 0, 0.5), (1, 1, 0.5)]


def test_slug_and_word_count(spark):
    df = spark.createDataFrame([("The Daily  Show",)], "t string")
    row = df.select(slug("t").alias("s"), word_count("t").alias("w")).first()
    assert row.s == "the_daily__show" and row.w == 3


def test_paging_optional_filters_and_parameterised_sql(spark):
    from podlens.operators.core import page, run_sql, where_optional
    df = spark.createDataFrame([(i, "a" if i % 2 else "b") for i in range(7)], "id int, k string")
    pages = [page(df, [F.col("id")], limit=3, offset=o).collect() for o in (0, 3, 6)]
    assert [r.id for p in pages for r in p] == list(range(7))
    assert where_optional(df, k="a", id=None).count() == 3
    out = run_sql(spark, "SELECT count(*) AS n FROM t WHERE id >= :low", {"t": df}, low=4)
    assert out.first().n == 3
