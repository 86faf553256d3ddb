"""Streaming jobs: restarts, retries and the daily promotion."""

from __future__ import annotations

import os
import shutil

import pytest
from rules import EVENT_FIELDS

from trailmark.operators import sessions
from trailmark.operators.events import routed_events, with_event_time
from trailmark.schema import EVENT_SCHEMA
from trailmark.streaming import ingest


def _event(**fields):
    return tuple(fields.get(f) for f in EVENT_FIELDS)


def _split_topic(spark, odd, folder, parts=3):
    """Write the stored messages as several record files of one topic."""
    messages = spark.read.parquet(f"{odd}/messages.parquet")
    chunks = messages.randomSplit([1.0] * parts, seed=1)
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(f"{folder}/staging-{i}")
    return messages, [f"{folder}/staging-{i}" for i in range(parts)]


def _land(src, topic_dir):
    os.makedirs(topic_dir, exist_ok=True)
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            shutil.copy(f"{src}/{name}", f"{topic_dir}/{os.path.basename(src)}-{name}")


def test_raw_files_are_capped(spark, scratch):
    rows = [_event(sid=str(i)) for i in range(25)]
    spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.json(f"{scratch}/in")
    stream = spark.readStream.schema(EVENT_SCHEMA).json(f"{scratch}/in")
    ingest.run_to_end(ingest.write_raw_stream(stream, f"{scratch}/raw", f"{scratch}/ck", ingest.BOUNDED, 10))
    sizes = []
    for name in os.listdir(f"{scratch}/raw"):
        if name.endswith(".json"):
            with open(f"{scratch}/raw/{name}") as f:
                sizes.append(sum(1 for _ in f))
    assert sorted(sizes) == [5, 10, 10]
