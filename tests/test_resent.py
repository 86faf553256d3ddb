"""Records that the producer sent several times land once."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

from helpers import bag, rows_of
from rules import EVENT_FIELDS, decode_payload

from trailmark.plans import topic as topic_jobs
from trailmark.sources.events import read_events_json
from trailmark.streaming.ingest import BOUNDED, run_to_end

HOUR = timedelta(hours=1)


def landed_once(records):
    times = defaultdict(list)
    for key, value, time in records:
        times[key and bytes(key), value and bytes(value)].append(time)
    for (_, value), sent in times.items():
        sent.sort()
        for before, time in zip([None, *sent], sent, strict=False):
            if before is None or time - before > HOUR:
                yield tuple(decode_payload(value)[f] for f in EVENT_FIELDS)


def test_stored_topic_against_plain_rules(spark, odd):
    records = rows_of(spark.read.parquet(f"{odd}/messages.parquet"), ["key", "value", "timestamp"])
    found = topic_jobs.deduplicated_ingest_stream(spark, odd)
    assert bag(rows_of(found, EVENT_FIELDS)) == bag(landed_once(records))
