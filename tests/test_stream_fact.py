"""Streamed event fact: equal to one batch load for any batch size, across restarts and late re-sends."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from podlens.jobs.streams import load_stream_into_fact
from podlens.plans import warehouse as wh
from podlens.streaming import fact
from tests.test_streaming import _message, _stream, _write

EPISODES = "episode_id string, episode_key string, podcast_id string, duration_seconds bigint"


def made_up_messages():
    """Events of which some are sent again, later or out of order, and some can't be used."""
    out = [_message(i, i, episode="ep1" if i % 3 else "unknown", pct=float(i)) for i in range(20)]
    out += [_message(i, 30 + i, valid=False) for i in range(20, 24)] + [_message(24, 50, user=None)]
    again = [dict(_message(3, 100, pct=99.0), kafka_offset=100), dict(_message(4, 2, pct=1.0), kafka_offset=101),
             dict(_message(5, 5, pct=77.0), kafka_offset=102)]  # newer, older, equally old but sent later
    return out + again


@pytest.mark.parametrize("sizes, share", [([28], 0.25), ([5, 5, 5, 13], 0.0), ([9, 9, 10], 5.0)])
def test_equals_one_batch_load(spark, tmp_path, sizes, share):
    incoming, root = str(tmp_path / "in"), str(tmp_path / "out")
    episodes = spark.createDataFrame([("ep1", "key1", "pod1", 3600)], EPISODES)
    messages, at = made_up_messages(), 0
    for number, size in enumerate(sizes):
        _write(incoming, number, messages[at:at + size])
        at += size
        if number in (0, len(sizes) // 2, len(sizes) - 1):  # stopped and started again
            load_stream_into_fact(_stream(spark, incoming), episodes, root, share)
    found = {r.event_id: r for r in fact.read_fact(spark, root).collect()}
    assert len(found) == fact.read_fact(spark, root).count() == 20
    assert [found[f"e{i}"].completion_percentage for i in range(3, 7)] == [99.0, 4.0, 77.0, 6.0]
    assert (found["e1"].podcast_id, found["e1"].episode_duration_seconds) == ("pod1", 3600)
    assert (found["e6"].podcast_id, found["e6"].episode_key) == (None, None)
    assert found["e3"].ingestion_timestamp.hour == 13
    assert sorted(r.kafka_offset for r in fact.read_quarantine(spark, root).collect()) == [20, 21, 22, 23, 24]
    batch = fact.fact_rows(fact.decode_messages(spark.read.parquet(incoming)), episodes).select(*wh.FACT_COLUMNS)
    assert batch.exceptAll(fact.read_fact(spark, root)).isEmpty()


def test_a_repeated_micro_batch_changes_nothing(spark, tmp_path):
    incoming, root = str(tmp_path / "in"), str(tmp_path / "out")
    episodes = spark.createDataFrame([], EPISODES)
    _write(incoming, 0, made_up_messages())
    assert fact.read_fact(spark, root) is None
    for checkpoint in ("first", "lost"):  # a lost checkpoint offers everything again
        query = fact.write_fact_stream(_stream(spark, incoming), episodes, root, f"{root}/{checkpoint}", {"availableNow": True})
        query.awaitTermination()
    assert fact.read_fact(spark, root).agg(F.count("*"), F.count_distinct("event_id")).first() == (20, 20)
    assert fact.read_quarantine(spark, root).count() == 5


def test_messages_of_an_event_are_compared_once(spark, tmp_path):
    _write(str(tmp_path), 0, made_up_messages())
    rows = fact.fact_rows(fact.decode_messages(spark.read.parquet(str(tmp_path))), spark.createDataFrame([], EPISODES))
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [event_id") == 1
