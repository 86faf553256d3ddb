"""Inputs that real traffic holds and the stored tables do not; all made up here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trailmark.functions.timeparse import event_time
from trailmark.operators.collector import csv_cell_count
from trailmark.schema import CSV_FIELDS
from trailmark.sources.events import read_events_csv


def test_event_time_ends_with_the_text(spark):
    rows = spark.createDataFrame([("2024-03-05T01:02:03\n",), ("2024-03-05T01:02:03",)], "t string")
    assert [r[0] is None for r in rows.select(event_time("t")).collect()] == [True, False]


def test_csv_without_a_header_keeps_its_first_row(spark, scratch):
    rows = "".join(f"{sid}{',' * (len(CSV_FIELDS) - 1)}\n" for sid in ("s1", "s2"))
    with open(f"{scratch}/events.csv", "w", encoding="utf-8") as file:
        file.write(rows)
    assert {r.sid for r in read_events_csv(spark, scratch).collect()} == {"s1", "s2"}


def test_very_long_quoted_cell_is_counted(spark):
    line = spark.createDataFrame([('"' + 'a,""' * 25_000 + '",b',)], "line string")
    assert line.select(csv_cell_count(F.col("line"))).first()[0] == 2
