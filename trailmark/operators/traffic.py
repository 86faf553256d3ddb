"""Traffic reports over the final table: volumes, mix, geography, top lists,
and sketch-based estimates for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmark.functions.text import fold_search_text
from trailmark.operators.events import with_event_time


def type_action_counts(final_events: DataFrame) -> DataFrame:
    """Events and distinct sessions per exact (type, action)."""
    return final_events.groupBy("type", "action").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("sid").alias("sessions")
    )


def utc_day(ts_col: str = "event_time"):
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts_col) / F.lit(86_400_000_000)).cast("int"))


def events_per_day_by_type(final_events: DataFrame) -> DataFrame:
    """Daily events and distinct sessions per type (day null for unparseable times)."""
    timed = with_event_time(final_events)
    return timed.groupBy(utc_day().alias("day"), "type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("sid").alias("sessions")
    )


def culture_channel_mix(final_events: DataFrame) -> DataFrame:
    """Events, sessions and share of all events per (culture, channel)."""
    total = final_events.select(F.count(F.lit(1))).scalar()
    return (
        final_events.groupBy("culture", "channel")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("sid").alias("sessions"))
        .withColumn("share", F.col("events") / total)
    )


def geo_grid_counts(final_events: DataFrame) -> DataFrame:
    """Events and sessions per one-degree cell; out-of-range coordinates dropped."""
    lat, lon = F.col("latitude"), F.col("longitude")
    located = final_events.where(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))
    return located.groupBy(
        F.floor(lat).cast("int").alias("lat_cell"), F.floor(lon).cast("int").alias("lon_cell")
    ).agg(F.count(F.lit(1)).alias("events"), F.count_distinct("sid").alias("sessions"))


def ip_activity(final_events: DataFrame) -> DataFrame:
    """Per client address: events, sessions and event-time range."""
    timed = with_event_time(final_events).where(F.col("ipAddress").isNotNull())
    return timed.groupBy("ipAddress").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("sid").alias("sessions"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def top_sessions(final_events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest session ids with their share of all events.

    The per-session counts are reduced with a distributed top-k (each
    partition keeps its best ``n``), so no task sees more than that.
    """
    total = final_events.select(F.count(F.lit(1))).scalar()
    per_session = final_events.where(F.col("sid").isNotNull()).groupBy("sid").agg(
        F.count(F.lit(1)).alias("events")
    )
    best = per_session.orderBy(F.col("events").desc(), F.col("sid").asc()).limit(n)
    order = Window.orderBy(F.col("events").desc(), F.col("sid").asc())
    return best.select(
        F.row_number().over(order).alias("rank"),
        "sid",
        "events",
        (F.col("events") / total).alias("share"),
    )


def folded_searches(events: DataFrame, *keys: str) -> DataFrame:
    """Searches per ``keys`` and query text, with the folded query (NFKC, lower
    case, white space collapsed), which may be empty.

    The fold runs in Python, once per group of equal texts; callers drop empty
    queries after aggregating, so that no filter repeats the fold.
    """
    searches = events.where((F.col("type") == "search") & F.col("searchQuery").isNotNull())
    counted = searches.groupBy(*keys, "searchQuery").agg(F.count(F.lit(1)).alias("searches"))
    return counted.withColumn("query", fold_search_text(F.col("searchQuery")))


def top_search_queries(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most searched folded queries per culture.

    The rank filter lets Spark keep only the best ``n`` per culture in each
    partition before the shuffle.
    """
    counted = (
        folded_searches(events, "culture", "sid")
        .groupBy("culture", "query")
        .agg(
            F.sum("searches").alias("searches"),
            F.count_distinct("sid").alias("sessions"),
            F.min(F.col("query") == "").alias("_empty"),
        )
        .where(~F.col("_empty"))
    )
    order = Window.partitionBy("culture").orderBy(F.col("searches").desc(), F.col("query").asc())
    return (
        counted.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("culture", "rank", "query", "searches", "sessions")
    )


# Relative standard deviation for distinct-count sketches: well inside a 5 %
# error budget.
SKETCH_RSD = 0.01


def approx_distinct_sessions_by_type(final_events: DataFrame) -> DataFrame:
    """Exact events and estimated distinct sessions per type (HyperLogLog++)."""
    return final_events.groupBy("type").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("sid", SKETCH_RSD).cast("double").alias("sessions_estimate"),
    )


def approx_events_per_session_quantiles(final_events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of events per session, per channel."""
    per_session = final_events.where(F.col("sid").isNotNull()).groupBy("channel", "sid").agg(
        F.count(F.lit(1)).alias("n")
    )
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return per_session.groupBy("channel").agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("_q")
    ).select(
        "channel",
        "sessions",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def approx_top_products(final_events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent product ids with their counts.

    Counting per product is a partially aggregated group-by and the top-k is
    distributed, so exact counts cost no more than a sketch here; the
    estimate column carries the exact count.
    """
    counts = final_events.where(F.col("productId").isNotNull()).groupBy("productId").agg(
        F.count(F.lit(1)).alias("events")
    )
    return (
        counts.orderBy(F.col("events").desc(), F.col("productId").asc())
        .limit(n)
        .select("productId", F.col("events").cast("double").alias("events_estimate"))
    )


def approx_distinct_queries(events: DataFrame) -> DataFrame:
    """Exact searches and estimated distinct folded queries per culture
    (queries that fold to nothing are left out)."""
    query = F.col("query")
    kept = F.when(query != "", query)
    return (
        folded_searches(events, "culture")
        .groupBy("culture")
        .agg(
            F.sum(F.when(kept.isNotNull(), F.col("searches"))).alias("searches"),
            F.approx_count_distinct(kept, SKETCH_RSD).cast("double").alias("queries_estimate"),
        )
        .where(F.col("searches") > 0)
    )
