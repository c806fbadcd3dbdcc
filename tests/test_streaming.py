"""Streams: decoding, restart without loss or repeats, windows against batch, late data."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from podlens.sources.tables import EVENT_STREAM
from podlens.streaming import events as ev

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def _message(i, minute, user="u1", episode="ep1", kind="play", pct=50.0, valid=True):
    # made-up listening events for the test
    body = {"event_id": f"e{i}", "user_id": user, "episode_id": episode, "session_id": "s1",
            "event_type": kind, "platform": "ios", "completion_percentage": pct,
            "position_seconds": 100, "skip_count": 0, "rewind_count": 1,
            "timestamp": (T0 + dt.timedelta(minutes=minute)).isoformat() + "Z"}
    value = json.dumps(body) if valid else '{"event_id": "broken'
    return {"topic": "listening_events", "partition": 0, "kafka_offset": i,
            "kafka_timestamp": T0 + dt.timedelta(minutes=minute), "key": user, "value": value}


def _write(folder, index, messages):
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist(messages, schema=pa.schema([
        ("topic", pa.string()), ("partition", pa.int32()), ("kafka_offset", pa.int64()),
        ("kafka_timestamp", pa.timestamp("us", tz="UTC")), ("key", pa.string()),
        ("value", pa.string())]))
    path = os.path.join(folder, f"m-{index:04d}.parquet")
    pq.write_table(table, path)
    stamp = time.time() - 1000 + index
    os.utime(path, (stamp, stamp))


def _stream(spark, folder):
    return spark.readStream.schema(EVENT_STREAM).option("maxFilesPerTrigger", 1).parquet(folder)


def test_parse_flags_and_bad_values(spark):
    rows = [_message(1, 0), _message(2, 1, kind="complete"), _message(3, 2, valid=False),
            _message(4, 3, user=None)]
    df = spark.createDataFrame(rows, EVENT_STREAM)
    out = {r.kafka_offset: r for r in ev.parse_event_stream(df).collect()}
    assert out[1].is_valid and out[1].is_session_start and not out[1].is_session_end
    assert out[2].is_session_end and out[2].event_date == "2024-03-01" and out[2].event_hour == 12
    assert out[3].event_id is None and not out[3].is_valid and not out[3].is_session_start
    assert not out[4].is_valid
    assert out[1].stream_engagement_score == 60 + 0.0 + 2 + 1.5 - 0


def test_bronze_restart_keeps_every_message_once(spark, tmp_path):
    incoming, out, chk = str(tmp_path / "in"), str(tmp_path / "bronze"), str(tmp_path / "chk")
    batches = [[_message(i, i) for i in range(k * 5, k * 5 + 5)] for k in range(4)]
    batches[1].append(_message(99, 7, valid=False))
    for round_ in (range(0, 2), range(2, 4)):
        for k in round_:
            _write(incoming, k, batches[k])
        ev.write_bronze_stream(ev.parse_event_stream(_stream(spark, incoming)), out, chk,
                               trigger={"availableNow": True}).awaitTermination()
    stored = ev.read_bronze(spark, out)
    assert stored.count() == 21
    assert stored.select("kafka_offset").distinct().count() == 21
    batch = ev.parse_event_stream(spark.createDataFrame(
        [m for b in batches for m in b], EVENT_STREAM))
    assert sorted(map(tuple, stored.select(*ev.PARSED_COLUMNS).collect()), key=str) == \
        sorted(map(tuple, batch.collect()), key=str)


def test_windows_equal_batch_on_closed_windows_and_drop_late_events(spark, tmp_path):
    incoming, out, chk = str(tmp_path / "in"), str(tmp_path / "metrics"), str(tmp_path / "chk")
    early = [_message(i, i, user=f"u{i % 3}") for i in range(30)]
    mid = [_message(50 + i, 30 + i) for i in range(3)]
    # At minute 2, two batches after the watermark passed minute 19: dropped.
    late = [_message(100, 2, user="late")]
    tail = [_message(200 + i, 40 + i) for i in range(3)]
    for k, batch in enumerate([early, mid, late, tail]):
        _write(incoming, k, batch)
    ev.write_metrics_stream(ev.windowed_episode_metrics(ev.parse_event_stream(_stream(spark, incoming))),
                            out, chk, trigger={"availableNow": True}).awaitTermination()
    got = {r.window_start: (r.total_events, r.unique_listeners) for r in spark.read.parquet(out).collect()}
    # final watermark 12:32: windows ending by then are emitted, later ones are not
    assert set(got) == {T0 + dt.timedelta(minutes=5 * w) for w in range(6)}
    assert got[T0] == (5, 3)        # the late event is not counted
    batch = ev.parse_event_stream(spark.createDataFrame(early + mid, EVENT_STREAM)).groupBy(
        F.window("event_timestamp", "5 minutes")).agg(F.count(F.lit(1)).alias("n"))
    closed = {r.window.start: r.n for r in batch.collect() if r.window.end <= T0 + dt.timedelta(minutes=32)}
    assert closed == {k: v[0] for k, v in got.items()}


def test_auth_failure_windows(spark, tmp_path):
    from tests.test_oplogs import AUDIT
    rows = [(T0 + dt.timedelta(minutes=i), "failed_auth", "u", "t", "10.0.0.1", None, None, None, None)
            for i in range(6)]
    rows += [(T0 + dt.timedelta(hours=3), "failed_auth", "u", "t", "10.0.0.9", None, None, None, None)]
    folder = str(tmp_path / "audit")
    spark.createDataFrame(rows, AUDIT).coalesce(1).write.parquet(folder)
    from podlens.sources.tables import AUDIT_LOG
    stream = spark.readStream.schema(AUDIT_LOG).parquet(folder)
    out, chk = str(tmp_path / "out"), str(tmp_path / "chk")
    ev.write_metrics_stream(ev.auth_failure_windows(stream), out, chk,
                            trigger={"availableNow": True}).awaitTermination()
    got = spark.read.parquet(out).collect()
    assert got and all(r.failures >= 5 and r.ip_address == "10.0.0.1" for r in got)
    assert all(r.window_end <= T0 + dt.timedelta(hours=3) - dt.timedelta(minutes=10) for r in got)
    assert len(got) == 12           # one-hour windows sliding by 5 minutes that hold all six
