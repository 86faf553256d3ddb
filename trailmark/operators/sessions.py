"""Session analytics that stay correct and balanced when one session id holds
a large share of all events.

The ordered operations (activity windows, product paths, transitions) cut
each session's timeline into fixed time slots.  Per-slot work is bounded by
how many events one session makes in one slot, and the per-session step only
sees one row per non-empty slot, which is bounded by the time span, not by
the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmark.operators.events import with_event_time

MICROS_PER_MINUTE = 60_000_000


def _micros(minutes: float) -> int:
    return int(minutes * MICROS_PER_MINUTE)


def session_slots(events: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Per (sid, slot of ``gap_minutes``): first and last event time in micros
    and the row count.  Expects ``sid`` and a non-null ``event_time``.

    This is a plain aggregation, so map-side partial aggregation collapses a
    busy session before any shuffle.  Slots are additive: slots computed on
    parts of the input can be merged with min, max and sum.
    """
    gap = _micros(gap_minutes)
    us = F.unix_micros("event_time")
    return events.groupBy("sid", F.floor(us / F.lit(gap)).alias("slot")).agg(
        F.min(us).alias("first_us"),
        F.max(us).alias("last_us"),
        F.count(F.lit(1)).alias("events"),
    )


def windows_from_slots(slots: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Activity windows from slot summaries.

    Any two events of one slot are less than a gap apart, so only the first
    event of a slot can open a window, and it does when the previous non-empty
    slot of that session ended a gap or more before it.
    """
    gap = _micros(gap_minutes)
    by_slot = Window.partitionBy("sid").orderBy("slot")
    prev_last = F.lag("last_us").over(by_slot)
    opens = F.when(prev_last.isNull() | (F.col("first_us") - prev_last >= gap), 1).otherwise(0)
    numbered = slots.withColumn("_opens", opens).withColumn(
        "_window", F.sum("_opens").over(by_slot.rowsBetween(Window.unboundedPreceding, 0))
    )
    return (
        numbered.groupBy("sid", "_window")
        .agg(
            F.min("first_us").alias("_start"),
            F.max("last_us").alias("_end"),
            F.sum("events").alias("events"),
        )
        .select(
            "sid",
            F.timestamp_micros("_start").alias("window_start"),
            F.timestamp_micros(F.col("_end") + F.lit(gap)).alias("window_end"),
            F.col("events").cast("long").alias("events"),
        )
    )


def session_windows(events: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Split each session id's events into activity windows.

    Events sorted by time stay in one window while each comes less than
    ``gap_minutes`` after the previous; a longer gap opens a new window.  A
    window ends at its last event plus the gap.
    """
    timed = with_event_time(events).where(F.col("sid").isNotNull() & F.col("event_time").isNotNull())
    return windows_from_slots(session_slots(timed, gap_minutes), gap_minutes)


def session_summary(events: DataFrame) -> DataFrame:
    """One row per session id: size, time span, searches, clicks, products."""
    timed = with_event_time(events).where(F.col("sid").isNotNull())
    summary = timed.groupBy("sid").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.count_if(F.col("type") == "search").alias("searches"),
        F.count_if(F.col("action") == "click").alias("clicks"),
        F.count_distinct("productId").alias("products"),
    )
    duration = (F.unix_micros("last_time") - F.unix_micros("first_time")) / F.lit(1_000_000.0)
    return summary.select(
        "sid",
        "events",
        "first_time",
        "last_time",
        duration.alias("duration_seconds"),
        "searches",
        "clicks",
        "products",
    )


def search_to_click_conversion(events: DataFrame) -> DataFrame:
    """Share of searching sessions that later click a product component.

    A session converts when a component click with a product comes strictly
    after its earliest search.  Its culture is that of its earliest row.  All
    per-session facts are aggregates, so the plan is two aggregations.
    """
    timed = with_event_time(events).where(F.col("sid").isNotNull() & F.col("event_time").isNotNull())
    is_search = F.col("type") == "search"
    is_click = (
        (F.col("type") == "component") & (F.col("action") == "click") & F.col("productId").isNotNull()
    )
    per_session = timed.groupBy("sid").agg(
        F.min(F.when(is_search, F.col("event_time"))).alias("first_search"),
        F.max(F.when(is_click, F.col("event_time"))).alias("last_click"),
        F.min(
            F.struct(F.col("event_time"), F.col("culture").isNull().alias("_null"), F.col("culture"))
        ).alias("_first"),
    )
    searching = per_session.where(F.col("first_search").isNotNull())
    converted = F.coalesce(F.col("last_click") > F.col("first_search"), F.lit(False))
    return (
        searching.groupBy(F.col("_first.culture").alias("culture"))
        .agg(
            F.count(F.lit(1)).alias("search_sessions"),
            F.count_if(converted).alias("converted_sessions"),
        )
        .withColumn("rate", F.col("converted_sessions") / F.col("search_sessions"))
    )


def _product_steps(events: DataFrame, slot_minutes: float) -> DataFrame:
    """Rows with sid, productId and event time, numbered within their
    (sid, slot) by (event time, productId), with the slot's summary."""
    timed = with_event_time(events).where(
        F.col("sid").isNotNull() & F.col("productId").isNotNull() & F.col("event_time").isNotNull()
    )
    us = F.unix_micros("event_time")
    return timed.select(
        "sid",
        "productId",
        us.alias("us"),
        F.floor(us / F.lit(_micros(slot_minutes))).alias("slot"),
    )


def product_transitions(events: DataFrame, slot_minutes: float = 1.0) -> DataFrame:
    """Moves from one product to the next within a session.

    Per session, rows are ordered by event time, then productId; each pair of
    consecutive rows is a transition, equal products and repeated rows
    included.  Inside a slot the predecessor comes from a window over that
    slot; the first row of a slot takes the last row of the previous non-empty
    slot of its session, from a window over the slots' first rows only.
    """
    steps = _product_steps(events, slot_minutes)
    in_slot = Window.partitionBy("sid", "slot").orderBy("us", "productId")
    whole_slot = in_slot.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = steps.select(
        "sid",
        "slot",
        F.col("productId").alias("to_product"),
        F.lag("productId").over(in_slot).alias("_prev"),
        F.row_number().over(in_slot).alias("_rn"),
        F.last("productId").over(whole_slot).alias("_slot_last"),
    )
    by_slot = Window.partitionBy("sid").orderBy("slot")
    inside = ranked.where(F.col("_rn") > 1).select("sid", F.col("_prev").alias("from_product"), "to_product")
    between = ranked.where(F.col("_rn") == 1).select(
        "sid", F.lag("_slot_last").over(by_slot).alias("from_product"), "to_product"
    )
    pairs = inside.unionByName(between).where(F.col("from_product").isNotNull())
    return pairs.groupBy("from_product", "to_product").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("sid").alias("sessions"),
    )


def session_product_paths(events: DataFrame, slot_minutes: float = 60.0) -> DataFrame:
    """Ordered list of the products each session touched, complete however long.

    Each slot's products are sorted where they are, then the per-session step
    only concatenates pre-sorted slot lists in slot order.
    """
    steps = _product_steps(events, slot_minutes)
    per_slot = steps.groupBy("sid", "slot").agg(
        F.array_sort(F.collect_list(F.struct("us", "productId"))).alias("_steps")
    )
    per_session = per_slot.groupBy("sid").agg(
        F.array_sort(F.collect_list(F.struct("slot", "_steps"))).alias("_slots")
    )
    return per_session.select(
        "sid",
        F.transform(
            F.flatten(F.transform("_slots", lambda s: s["_steps"])), lambda x: x["productId"]
        ).alias("products"),
    )
