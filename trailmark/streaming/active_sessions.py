"""Active sessions of any period, answered from one small summary per day.

A summary holds the number of events and a HyperLogLog sketch of the session ids.
Sketches of several days merge without counting a session twice, so a period of any
length needs only the summaries of its days, and no event is read again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.operators.events import with_event_time
from trailmark.operators.traffic import utc_day
from trailmark.streaming.days import take_new_rows
from trailmark.streaming.zones import Zones

#: Sketches of 2^14 registers: a standard error of 0.8 %, in 16 KB a day.
SKETCH_BITS = 14

SUMMARY_DDL = "day date, events long, sessions binary, run string"


def summarize_days(spark: SparkSession, zones: Zones, **options: str) -> None:
    """Adds the final table's rows that no earlier run took to the summaries of their days.

    A row belongs to the UTC day of its event time.  Late rows add a second summary to a day
    that has one; readers merge them.  Rows without a readable time are left out.
    """

    def summarize(rows: DataFrame, batch: int) -> None:
        timed = with_event_time(rows).where("event_time is not null")
        days = timed.groupBy(utc_day().alias("day")).agg(
            F.count("*").alias("events"), F.hll_sketch_agg("sid", F.lit(SKETCH_BITS)).alias("sessions")
        )
        days.coalesce(1).write.mode("overwrite").parquet(f"{zones.sessions}/run={batch}")

    take_new_rows(spark, zones, "sessions", summarize, **options)


def _merged() -> list:
    return [
        F.sum("events").alias("events"),
        F.hll_sketch_estimate(F.hll_union_agg("sessions")).cast("double").alias("sessions_estimate"),
    ]


def active_sessions(spark: SparkSession, path: str, first: date, last: date) -> DataFrame:
    """One row: ``events`` from the ``first`` to the ``last`` day, both included, and about
    how many distinct sessions they have, as ``sessions_estimate``."""
    days = spark.read.schema(SUMMARY_DDL).parquet(path)
    events, sessions = _merged()
    return days.where(F.col("day").between(first, last)).agg(
        F.coalesce(events, F.lit(0)).alias("events"), F.coalesce(sessions, F.lit(0.0)).alias("sessions_estimate")
    )


def rolling_active_sessions(spark: SparkSession, path: str, lengths: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """For each day with events, as ``last_day``, and each length in ``days``: the events and
    about how many distinct sessions the period has that ends with this day."""
    days = spark.read.schema(SUMMARY_DDL).parquet(path)
    periods = F.explode(F.array(*map(F.lit, lengths))).alias("days")
    # A day counts in every period that ends on it or up to a period's length later.
    ends = F.explode(F.sequence("day", F.date_add("day", F.col("days") - 1))).alias("last_day")
    counted = days.select("*", periods).select("*", ends)
    present = days.select(F.col("day").alias("last_day")).distinct()
    return counted.join(present, "last_day", "left_semi").groupBy("last_day", "days").agg(*_merged())
