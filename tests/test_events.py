"""Row-level event operators."""

from __future__ import annotations

from datetime import datetime, timezone

from helpers import bag, rows_of
from pyspark.sql import functions as F
from rules import EVENT_FIELDS, event_time

from trailmark.operators import events
from trailmark.schema import EVENT_SCHEMA

TIMES = [
    "2024-03-05T03:02:03+03:00",
    "2024-03-05T01:02:03Z",
    "2024-11-08T10:19:56.654466",
    "2024-11-08 10:19",
    "2024-11-08T10:19:56.1-05:30",
    "2024-13-01T00:00:00",
    "2024-02-30T00:00:00",
    "2024",
    "12:30:00",
    "",
    "yesterday",
    None,
]


def _event(**fields):
    return tuple(fields.get(f) for f in EVENT_FIELDS)


def test_event_time_rules(spark):
    df = spark.createDataFrame([_event(timestamp=t) for t in TIMES], EVENT_SCHEMA)
    got = [r["event_time"] for r in events.with_event_time(df).collect()]
    want = [event_time(t) for t in TIMES]
    assert [g.replace(tzinfo=timezone.utc) if g else None for g in got] == want


def test_event_time_ignores_session_zone(spark):
    df = spark.createDataFrame([_event(timestamp="2024-03-05T03:02:03")], EVENT_SCHEMA)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        micros = events.with_event_time(df).select(F.unix_micros("event_time")).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert micros == int(datetime(2024, 3, 5, 3, 2, 3, tzinfo=timezone.utc).timestamp() * 1_000_000)


def test_sort_by_event_time_positions(spark, odd):
    landed = spark.read.parquet(f"{odd}/landed_events.parquet")
    out = events.sort_by_event_time(landed.repartition(7), extra_keys=["landed_at"]).collect()
    positions = sorted(r["position"] for r in out)
    assert positions == list(range(1, len(out) + 1))
    by_pos = sorted(out, key=lambda r: r["position"])
    keys = [(r["event_time"] is None, r["event_time"] or datetime.min) for r in by_pos]
    assert keys == sorted(keys)
    offset_first = spark.createDataFrame(
        [_event(timestamp="2024-03-05T01:02:03Z", sid="b"), _event(timestamp="2024-03-05T03:02:03+03:00", sid="a")],
        EVENT_SCHEMA,
    )
    ordered = [r["sid"] for r in sorted(events.sort_by_event_time(offset_first).collect(), key=lambda r: r["position"])]
    assert ordered == ["a", "b"]


def test_routing_splits_input_exactly(spark, odd):
    landed = spark.read.parquet(f"{odd}/landed_events.parquet")
    routed = events.routed_events(landed)
    unrouted = events.unroutable_events(landed)
    assert bag(rows_of(routed)) + bag(rows_of(unrouted)) == bag(rows_of(landed))
    assert all(r["type"] in (None, "") for r in unrouted.collect())


def test_validation_and_rejection(spark, odd):
    landed = spark.read.parquet(f"{odd}/landed_events.parquet")
    checked = events.validate_events(landed).collect()
    for r in checked:
        want = [f for f in EVENT_FIELDS[:9] if r[f] is None]
        assert r["missing"] == want
    rejected = events.rejected_events(landed)
    valid = events.valid_events(landed)
    assert rejected.count() + valid.count() == landed.count()


def test_normalize_search(spark):
    rows = [
        _event(type="search", searchQuery=None, productId="0"),
        _event(type="search", searchQuery="", productId="7"),
        _event(type="search", searchQuery="shoes", productId="9"),
        _event(type="Search", searchQuery=None, productId="3"),
    ]
    out = events.normalize_search(spark.createDataFrame(rows, EVENT_SCHEMA), F.lit("unspecified")).collect()
    assert [(r["searchQuery"], r["productId"]) for r in out] == [
        ("unspecified", None),
        ("", "7"),
        ("shoes", "9"),
        (None, "3"),
    ]


def test_distinct_types_and_presence(spark, odd):
    landed = spark.read.parquet(f"{odd}/landed_events.parquet")
    got = {r["type"] for r in events.distinct_types(landed).collect()}
    assert got == {r["type"] for r in landed.select("type").collect()}
    assert events.is_empty(events.filter_by_type(landed, "never-a-type"))
    assert not events.is_empty(landed)


def test_late_events(spark, odd):
    landed = spark.read.parquet(f"{odd}/landed_events.parquet")
    want = []
    for r in landed.collect():
        et = event_time(r["timestamp"])
        if et is None:
            continue
        lag = (r["landed_at"].replace(tzinfo=timezone.utc) - et).total_seconds()
        if lag > 3600:
            want.append((r["sid"], round(lag, 3)))
    got = [(r["sid"], round(r["lag_seconds"], 3)) for r in events.late_events(landed).collect()]
    assert bag(got) == bag(want)


def test_landing_lag_by_day(spark, odd):
    import math
    from collections import defaultdict

    landed = spark.read.parquet(f"{odd}/landed_events.parquet")
    per_day, counts = defaultdict(list), defaultdict(int)
    for r in landed.collect():
        landed_at = r["landed_at"].replace(tzinfo=timezone.utc)
        day = landed_at.date()
        counts[day] += 1
        et = event_time(r["timestamp"])
        if et is not None:
            per_day[day].append((landed_at - et).total_seconds())
    out = {r["landed_day"]: r for r in events.landing_lag_by_day(landed).collect()}
    assert set(out) == set(counts)
    for day, lags in per_day.items():
        lags.sort()
        row = out[day]
        assert row["events"] == counts[day] and row["timed_events"] == len(lags)
        for q, got in ((0.5, row["lag_p50_seconds"]), (0.95, row["lag_p95_seconds"])):
            target = math.ceil(q * len(lags))
            ranks = [i + 1 for i, v in enumerate(lags) if abs(v - got) < 1e-6]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(lags) + 1
