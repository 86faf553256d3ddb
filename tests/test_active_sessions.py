"""Active sessions from stored daily summaries against exact counts."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import date, timedelta

import pytest
from helpers import rows_of
from rules import event_time

from trailmark.plans import maintenance
from trailmark.sources.events import write_by_type


def test_any_period_is_close_to_exact_counts(spark, odd):
    events, sessions = defaultdict(int), defaultdict(set)
    stored = spark.read.parquet(f"{odd}/landed_events.parquet").where("type <> ''")
    for sid, time in rows_of(stored, ["sid", "timestamp"]):
        if event_time(time):
            day = event_time(time).date()
            events[day] += 1
            sessions[day] |= {sid} - {None}
    found = {(r["last_day"], r["days"]): r for r in maintenance.sessions_any_period(spark, odd).collect()}
    assert found.keys() == {(day, days) for day in events for days in (1, 7, 28)}
    for (last, days), row in found.items():
        period = [last - timedelta(days=n) for n in range(days)]
        assert row["events"] == sum(events.get(day, 0) for day in period)
        exact = len(set().union(*(sessions.get(day, set()) for day in period)))
        assert row["sessions_estimate"] == pytest.approx(exact, rel=0.05)
