"""What users chose after a search, and what they saw without choosing it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmark.functions.text import fold_search_text
from trailmark.operators.events import with_event_time

MICROS_PER_MINUTE = 60_000_000


def products_for_query(events: DataFrame, slot_minutes: float = 1.0) -> DataFrame:
    """Which products sessions click after a search: per folded ``query`` and
    ``productId`` the ``clicks`` and distinct ``sessions``.

    A click belongs to the latest strictly earlier search of its session; of several
    at that instant, to the lowest query.  Clicks without one are left out.

    Repeated rows are counted before anything is ordered.  Sessions are then ordered in
    slots of time: a click takes the last search before it in its own slot, else the last
    one of the session's earlier slots.  So a session with a large share of all events
    is spread over many tasks, and only one row per slot is ordered for it as a whole.
    """
    is_search = (F.col("type") == "search") & F.col("searchQuery").isNotNull()
    is_click = (F.col("type") == "component") & (F.col("action") == "click") & F.col("productId").isNotNull()
    us = F.unix_micros("event_time")
    timed = with_event_time(events).where(F.col("sid").isNotNull() & F.col("event_time").isNotNull())
    timed = timed.select("*", us.alias("us"), F.floor(us / (slot_minutes * MICROS_PER_MINUTE)).alias("slot"))
    moment = ["sid", "slot", "us"]

    texts = timed.where(is_search).groupBy(*moment, "searchQuery").agg(F.lit(0).alias("clicks"))
    queries = texts.select(*moment, fold_search_text("searchQuery").alias("query"))
    searches = queries.groupBy(*moment).agg(F.min(F.when(F.col("query") != "", F.col("query"))).alias("query"))
    searches = searches.where(F.col("query").isNotNull())
    clicks = timed.where(is_click).groupBy(*moment, "productId").agg(F.count("*").alias("clicks"))

    before = Window.partitionBy("sid", "slot").orderBy("us").rangeBetween(Window.unboundedPreceding, -1)
    whole_slot = Window.partitionBy("sid", "slot").orderBy("us")
    whole_slot = whole_slot.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = searches.unionByName(clicks, allowMissingColumns=True).select(
        "sid",
        "slot",
        "productId",
        "clicks",
        F.last("query", ignorenulls=True).over(before).alias("query"),
        F.last("query", ignorenulls=True).over(whole_slot).alias("last_of_slot"),
        F.row_number().over(Window.partitionBy("sid", "slot").orderBy("us")).alias("place"),
    )
    earlier_slots = Window.partitionBy("sid").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.where("place = 1").select(
        "sid", "slot", F.last("last_of_slot", ignorenulls=True).over(earlier_slots).alias("carried")
    )
    inside = found.where("query is not null")
    across = found.where("query is null and productId is not null").drop("query").join(
        carried.where("carried is not null").withColumnRenamed("carried", "query"), ["sid", "slot"]
    )
    columns = ["query", "productId", "sid", "clicks"]
    return (
        inside.where("productId is not null").select(*columns)
        .unionByName(across.select(*columns))
        .groupBy("query", "productId", "sid")
        .agg(F.sum("clicks").alias("clicks"))
        .groupBy("query", "productId")
        .agg(F.sum("clicks").alias("clicks"), F.count("*").alias("sessions"))
    )


def retargeting_audience(events: DataFrame) -> DataFrame:
    """Products that a session was shown but never clicked: ``sid``, ``productId``,
    ``impressions`` and when it was ``last_seen`` (null without a readable time)."""
    shown = F.col("action") == "impression"
    known = with_event_time(events.where("sid is not null and productId is not null"))
    return (
        known.groupBy("sid", "productId")
        .agg(
            F.count_if(shown).alias("impressions"),
            F.count_if(F.col("action") == "click").alias("clicks"),
            F.max(F.when(shown, F.col("event_time"))).alias("last_seen"),
        )
        .where("impressions > 0 and clicks = 0")
        .drop("clicks")
    )


def ad_lift(events: DataFrame) -> DataFrame:
    """Whether sessions that were shown a product's ad click the product more often.

    One row per ``productId`` with ad views.  ``shown`` counts the sessions with such a
    view and ``shown_clicked`` those that clicked a component of the product after their
    first one; ``others`` and ``others_clicked`` count all other sessions and those of them
    with a click.  Both rates are shares of these; ``others_rate`` is null without others.
    Sessions without a readable time do not count.
    """
    viewed = (F.col("type") == "ad") & (F.col("action") == "impression")
    clicked = (F.col("type") == "component") & (F.col("action") == "click")
    timed = with_event_time(events).where("sid is not null and event_time is not null")
    sessions = timed.select(F.count_distinct("sid")).scalar()
    per_session = (
        timed.where((viewed | clicked) & F.col("productId").isNotNull())
        .groupBy("productId", "sid")
        .agg(
            F.min(F.when(viewed, F.col("event_time"))).alias("first_view"),
            F.max(F.when(clicked, F.col("event_time"))).alias("last_click"),
        )
    )
    return (
        per_session.groupBy("productId")
        .agg(
            F.count("first_view").alias("shown"),
            F.count_if(F.col("last_click") > F.col("first_view")).alias("shown_clicked"),
            F.count_if(F.col("first_view").isNull()).alias("others_clicked"),
        )
        .where("shown > 0")
        .withColumn("others", sessions - F.col("shown"))
        .select(
            "productId",
            "shown",
            "shown_clicked",
            "others",
            "others_clicked",
            (F.col("shown_clicked") / F.col("shown")).alias("shown_rate"),
            F.try_divide("others_clicked", "others").alias("others_rate"),
        )
    )
