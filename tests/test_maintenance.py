"""Upkeep of the zones, audiences and query recommendations."""

from __future__ import annotations

import glob
import os
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import duckdb
import pytest
from helpers import bag, rows_of
from rules import event_time, fold_query

from trailmark.operators import archive, audiences
from trailmark.plans import final_table, maintenance
from trailmark.schema import EVENT_FIELDS, EVENT_SCHEMA
from trailmark.sources.events import write_by_type
from trailmark.streaming.days import publish_event_days

QUERIES = [
    (maintenance.compact_final_table, maintenance.COMPACT_FINAL_TABLE_SQL),
    (maintenance.publish_event_days, maintenance.PUBLISH_EVENT_DAYS_SQL),
    (maintenance.archive_coverage, maintenance.ARCHIVE_COVERAGE_SQL),
    (maintenance.raw_zone_retention, maintenance.RAW_ZONE_RETENTION_SQL),
    (final_table.retargeting_audience, final_table.RETARGETING_AUDIENCE_SQL),
]


@pytest.mark.parametrize(("query", "sql"), QUERIES, ids=lambda q: getattr(q, "__name__", ""))
def test_queries_equal_their_sql(spark, odd, query, sql):
    with duckdb.connect() as db:
        db.execute("SET TimeZone = 'UTC'")
        for table in ("landed_events", "raw_lines", "archive_lines"):
            db.execute(f"CREATE VIEW {table} AS SELECT * FROM '{odd}/{table}.parquet'")
        expected = db.execute(sql)
        columns = [c[0] for c in expected.description]
        found = query(spark, odd)
        assert found.columns == columns
        assert bag(found.collect()) == bag(expected.fetchall())


def event(**fields):
    return tuple((dict.fromkeys(EVENT_FIELDS) | fields).values())


def test_coverage_counts_repeated_lines(spark):
    def lines(rows):
        return spark.createDataFrame(rows, "file string, line string")

    raw = lines([("f", "a"), ("f", "a"), ("f", "b"), ("g", ""), ("h", "x")])
    copies = lines([("f", "a"), ("f", "b"), ("f", "c"), ("g", ""), ("h", "x\r"), ("only archived", "a")])
    found = {tuple(r) for r in archive.archive_coverage(raw, copies).collect()}
    assert found == {("f", 3, 1, False), ("g", 1, 0, True), ("h", 1, 1, False)}


def clicks_after_searches(rows):
    """Every click against every search of its session."""
    searches, clicks, sessions = defaultdict(list), Counter(), defaultdict(set)
    rows = [dict(zip(EVENT_FIELDS, r, strict=True)) for r in rows]
    for r in rows:
        time, query = event_time(r["timestamp"]), fold_query(r["searchQuery"] or "")
        if r["type"] == "search" and time and query and r["sid"]:
            searches[r["sid"]].append((time, query))
    for r in rows:
        time = event_time(r["timestamp"])
        if (r["type"], r["action"]) != ("component", "click") or not time or r["productId"] is None:
            continue
        before = [s for s in searches[r["sid"]] if s[0] < time]
        if before:
            latest = max(before)[0]
            key = min(q for t, q in before if t == latest), r["productId"]
            clicks[key] += 1
            sessions[key].add(r["sid"])
    return {(*key, n, len(sessions[key])) for key, n in clicks.items()}


def test_clicks_belong_to_the_latest_earlier_search(spark):
    rnd = random.Random(4)
    start = datetime(2024, 11, 8, tzinfo=timezone.utc)
    rows = []
    for _ in range(3000):
        time = start + timedelta(seconds=rnd.randrange(0, 7200, 5))  # many ties, within slots and across
        sid = rnd.choice(["busy"] * 6 + ["s1", "s2", "s3", None])
        fields = {"sid": sid, "timestamp": time.isoformat()}
        if rnd.random() < 0.1:
            query = rnd.choice(["Red  Shoes", "red shoes ", "ＲＥＤ shoes", "bag", " ", None, "İ"])
            rows.append(event(type="search", searchQuery=query, **fields))
        else:
            action = rnd.choice(["click", "impression"])
            rows.append(event(type="component", action=action, productId=rnd.choice(["1", "01", None]), **fields))
    rows += rows[:200]
    found = audiences.products_for_query(spark.createDataFrame(rows, EVENT_SCHEMA).repartition(5))
    assert {tuple(r) for r in found.collect()} == clicks_after_searches(rows)


def test_stored_clicks_after_searches(spark, odd):
    rows = rows_of(spark.read.parquet(f"{odd}/landed_events.parquet"), EVENT_FIELDS)
    found = final_table.products_for_query(spark, odd)
    assert {tuple(r) for r in found.collect()} == clicks_after_searches(rows)
