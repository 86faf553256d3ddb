"""Streaming jobs over stored tables that are folders of part files."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest

from trailmark.plans import landed, topic
from trailmark.schema import MESSAGE_SCHEMA


def _at(minute: int) -> datetime:
    return datetime(2024, 11, 8, 12, minute, tzinfo=timezone.utc)


# Events made up for the tests: session, minute of the event, action.
EVENTS = [("s1", 0, "click"), ("s1", 4, "click"), ("s1", 50, "impression"), ("s2", 1, "click")]


@pytest.fixture(scope="module")
def in_parts(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    events = [{"sid": s, "timestamp": _at(m).isoformat(), "action": a, "type": "ad"} for s, m, a in EVENTS]
    records = [
        (b"key", json.dumps(e).encode(), topic.EVENT_TOPIC, 0, i, _at(i), 0) for i, e in enumerate(events)
    ]
    messages = spark.createDataFrame(records, MESSAGE_SCHEMA)
    messages.repartition(2).write.parquet(f"{folder}/messages.parquet")
    rows = [tuple(e.get(f.name, _at(59) if f.name == "landed_at" else None) for f in landed.LANDED_SCHEMA) for e in events]
    spark.createDataFrame(rows, landed.LANDED_SCHEMA).repartition(2).write.parquet(f"{folder}/landed_events.parquet")
    return folder


def test_records(spark, in_parts):
    got = topic.read_messages(spark, in_parts).collect()
    assert sorted(r["offset"] for r in got) == [0, 1, 2, 3]


def test_raw_stream(spark, in_parts):
    got = landed.write_raw_stream(spark, in_parts).collect()
    assert sorted(r["sid"] for r in got) == ["s1", "s1", "s1", "s2"]


def test_session_windows(spark, in_parts):
    got = topic.session_windows_stream(spark, in_parts).collect()
    assert sorted((r["sid"], r["events"]) for r in got) == [("s1", 1), ("s1", 2), ("s2", 1)]


def test_type_action_counts(spark, in_parts):
    got = topic.type_action_counts_stream(spark, in_parts).collect()
    assert sorted(tuple(r) for r in got) == [("ad", "click", 3, 2), ("ad", "impression", 1, 1)]


def test_windowed_counts(spark, in_parts):
    got = topic.windowed_counts_stream(spark, in_parts).collect()
    assert sorted((r["window_start"].minute, r["action"], r["events"]) for r in got) == [
        (0, "click", 3),
        (50, "impression", 1),
    ]


def test_type_action_counts_before_the_first_record(spark, tmp_path):
    (tmp_path / "messages.parquet").mkdir()
    assert topic.type_action_counts_stream(spark, str(tmp_path)).collect() == []


def test_windowed_counts_before_the_first_record(spark, tmp_path):
    (tmp_path / "messages.parquet").mkdir()
    assert topic.windowed_counts_stream(spark, str(tmp_path)).collect() == []
