"""Funnels, the effect of ads, and frequent product sequences."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import duckdb
import pytest
from helpers import bag, rows_of
from rules import event_time

from trailmark.operators import audiences, funnel, sequences
from trailmark.plans import final_table
from trailmark.schema import EVENT_FIELDS, EVENT_SCHEMA

SQL = {
    "session_funnel": final_table.SESSION_FUNNEL_SQL,
    "ad_lift": final_table.AD_LIFT_SQL,
}
OPERATORS = {"session_funnel": funnel.session_funnel, "ad_lift": audiences.ad_lift}


def made_up_events(seed, n, products="ABCD"):
    """Made-up events: one session has a third of the rows, and many share an instant."""
    rnd = random.Random(seed)
    start = datetime(2024, 11, 8, 23, 50, tzinfo=timezone.utc)
    rows = []
    for i in range(n):
        fields = {
            "sid": "busy" if i % 3 == 0 else rnd.choice([None, *(f"s{k}" for k in range(n // 12))]),
            "channel": rnd.choice(["web", "", None]),
            "timestamp": rnd.choice([(start + timedelta(seconds=rnd.randrange(0, 7200, 20))).isoformat()] * 20 + ["junk", None]),
            "type": rnd.choice(["search", "component", "component", "ad", None]),
            "action": rnd.choice(["impression", "click", None]),
            "productId": rnd.choice([*products, "", None]),
        }
        rows.append(tuple((dict.fromkeys(EVENT_FIELDS) | fields).values()))
    return rows + rows[: n // 10]


def by_sql(sql, source):
    with duckdb.connect() as db:
        db.execute("SET TimeZone = 'UTC'")
        db.execute(f"CREATE VIEW landed_events AS SELECT * FROM '{source}'")
        found = db.execute(sql)
        return [c[0] for c in found.description], found.fetchall()


@pytest.mark.parametrize("name", SQL)
def test_stored_events_equal_sql(spark, odd, name):
    columns, expected = by_sql(SQL[name], f"{odd}/landed_events.parquet")
    found = getattr(final_table, name)(spark, odd)
    assert found.columns == columns
    assert bag(found.collect()) == bag(expected)


@pytest.mark.parametrize("name", SQL)
def test_busy_sessions_and_ties_equal_sql(spark, scratch, name):
    events = spark.createDataFrame(made_up_events(1, 1500), EVENT_SCHEMA).repartition(5)
    events.write.parquet(f"{scratch}/events")
    _, expected = by_sql(SQL[name], f"{scratch}/events/*.parquet")
    assert expected
    assert bag(OPERATORS[name](events).collect()) == bag(expected)
    assert OPERATORS[name](events.limit(0)).collect() == []


def followed_sequences(rows, min_sessions, min_percent):
    """Extends every frequent sequence by every product, against the sessions that follow it."""
    paths = defaultdict(set)
    for row in (dict(zip(EVENT_FIELDS, r, strict=True)) for r in rows):
        if row["sid"] is not None and row["productId"] and event_time(row["timestamp"]):
            paths[row["sid"]].add((event_time(row["timestamp"]), row["productId"]))

    def follows(path, products):
        last = datetime.min.replace(tzinfo=timezone.utc)
        for product in products:
            times = [t for t, p in path if p == product and t > last]
            if not times:
                return False
            last = min(times)
        return True

    found, level = {}, {(): list(paths.values())}
    products = {p for path in paths.values() for _, p in path}
    while level:
        longer = {
            (*start, product): [path for path in followers if follows(path, (*start, product))]
            for start, followers in level.items()
            for product in products
        }
        level = {s: f for s, f in longer.items() if len(f) >= min_sessions and len(f) * 100 >= min_percent * len(paths)}
        products = {s[-1] for s in level}
        found |= {s: len(f) for s, f in level.items()}
    return {s: n for s, n in found.items() if len(s) > 1}


@pytest.mark.parametrize(("min_sessions", "min_percent"), [(5, 1), (2, 30)])
def test_frequent_sequences_equal_brute_force(spark, min_sessions, min_percent):
    rows = made_up_events(2, 260)
    expected = followed_sequences(rows, min_sessions, min_percent)
    assert max(map(len, expected)) > 2 and any(len(set(s)) < len(s) for s in expected)
    events = spark.createDataFrame(rows, EVENT_SCHEMA).repartition(3)
    found = sequences.frequent_product_sequences(events, min_sessions, min_percent)
    assert {tuple(r["products"]): r["sessions"] for r in found.collect()} == expected


def test_stored_sequences_equal_brute_force(spark, odd):
    stored = spark.read.parquet(f"{odd}/landed_events.parquet").where("type <> ''")
    found = final_table.frequent_product_sequences(spark, odd)
    expected = followed_sequences(rows_of(stored, EVENT_FIELDS), 5, 1)
    assert {tuple(r["products"]): r["sessions"] for r in found.collect()} == expected
    assert sequences.frequent_product_sequences(stored.limit(0)).collect() == []
