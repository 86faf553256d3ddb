"""Row-level event operators: routing, validation, preparation, ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmark.functions.timeparse import event_time, routable
from trailmark.schema import EVENT_FIELDS, REQUIRED_FIELDS
from trailmark.workspace import materialize


def with_event_time(events: DataFrame, name: str = "event_time") -> DataFrame:
    """Add the parsed event time (UTC instant, null when not a full date and time)."""
    return events.withColumn(name, event_time("timestamp"))


def filter_by_type(events: DataFrame, event_type: str) -> DataFrame:
    """Rows of one type, all columns kept.  Exact, case-sensitive match; a null
    type matches nothing."""
    return events.where(F.col("type") == F.lit(event_type))


def routed_events(events: DataFrame) -> DataFrame:
    """Rows the final table receives: type neither null nor empty."""
    return events.where(routable("type"))


def unroutable_events(events: DataFrame) -> DataFrame:
    """Rows that never reach the final table: type null or empty.  Together
    with ``routed_events`` they make up the input exactly."""
    return events.where(~F.coalesce(routable("type"), F.lit(False)))


def missing_required() -> Column:
    """Names of the required fields that are null, in definition order; an empty
    array for a valid row, never null."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FIELDS]))


def validate_events(events: DataFrame) -> DataFrame:
    """Add ``missing``.  Empty strings count as present; no value or range is
    checked, since the event definition has no such rule."""
    return events.withColumn("missing", missing_required())


def rejected_events(events: DataFrame) -> DataFrame:
    """Rows lacking a required field, with ``missing``."""
    return validate_events(events).where(F.size("missing") > 0)


def valid_events(events: DataFrame) -> DataFrame:
    """Rows that have every required field, with an empty ``missing``."""
    return validate_events(events).where(F.size("missing") == 0)


def normalize_search(events: DataFrame, fill: Column) -> DataFrame:
    """Search rows without a query get ``fill`` as query and lose their product.

    Only type exactly 'search' with a null query changes; a search with a query,
    even an empty one, keeps its product.  Both new values look at the original
    query.
    """
    unfilled = (F.col("type") == "search") & F.col("searchQuery").isNull()
    return events.withColumns(
        {
            "searchQuery": F.when(unfilled, fill).otherwise(F.col("searchQuery")),
            "productId": F.when(unfilled, F.lit(None).cast("string")).otherwise(F.col("productId")),
        }
    )


def distinct_types(events: DataFrame) -> DataFrame:
    """Distinct values of ``type``, null and empty string included."""
    return events.select("type").distinct()


def is_empty(events: DataFrame) -> bool:
    """Whether a table has no row; reads at most one row."""
    return events.isEmpty()


def type_counts(events: DataFrame) -> DataFrame:
    """Rows per exact type value, and whether that value can be routed."""
    return (
        events.groupBy("type")
        .agg(F.count(F.lit(1)).alias("events"))
        .withColumn("routable", F.coalesce(routable("type"), F.lit(False)))
    )


def duplicate_rows(events: DataFrame) -> DataFrame:
    """Distinct rows occurring at least twice, with ``copies``.  Nulls equal
    nulls; text compares exactly."""
    cols = events.columns
    return (
        events.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def late_events(events: DataFrame, max_lag_seconds: float = 3600.0) -> DataFrame:
    """Events that landed more than ``max_lag_seconds`` after their event time."""
    timed = with_event_time(events).where(F.col("event_time").isNotNull())
    lag = (F.unix_micros("landed_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (
        timed.withColumn("lag_seconds", lag)
        .where(F.col("lag_seconds") > max_lag_seconds)
        .select("sid", "type", "timestamp", "event_time", "landed_at", "lag_seconds")
    )


def event_order_keys(extra: list[str] | None = None) -> list[Column]:
    """Total order: event time first (nulls last), then every field ascending
    with nulls first, so that only identical rows tie."""
    keys = [F.col("event_time").asc_nulls_last()]
    keys += [F.col(c).asc_nulls_first() for c in EVENT_FIELDS + (extra or [])]
    return keys


def sort_by_event_time(events: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Order events by parsed event time and number them.

    The sort is a range-partitioned distributed sort, written once to a table
    under the session's shared folder together with each row's partition and
    place in it.  ``position`` is that place plus the sizes of the partitions
    before, which are few rows, so no step sees more than one partition.
    """
    ordered = with_event_time(events).orderBy(*event_order_keys(extra_keys))
    numbered = materialize(
        ordered.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id")),
        "sorted",
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias(
            "_before"
        ),
    )
    first_id = F.shiftleft(F.col("_part").cast("long"), 33)
    # One row per partition of the sort: a proven bound, so broadcasting is safe.
    return (
        numbered.join(F.broadcast(before), "_part")
        .withColumn(
            "position",
            F.coalesce(F.col("_before"), F.lit(0)) + (F.col("_id") - first_id) + F.lit(1),
        )
        .drop("_part", "_id", "_before")
    )


def landing_lag_by_day(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of landing: events, events with a parseable event time, and
    the median, 95th and 99th percentile of their landing lag in seconds.

    Watches the ingest stream: with a five-minute trigger the median should
    stay near minutes, and the tail shows late arrivals.
    """
    timed = with_event_time(events)
    lag = (F.unix_micros("landed_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    day = F.date_from_unix_date(F.floor(F.unix_micros("landed_at") / F.lit(86_400_000_000)).cast("int"))
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return (
        timed.groupBy(day.alias("landed_day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count("event_time").alias("timed_events"),
            q.alias("_q"),
        )
        .select(
            "landed_day",
            "events",
            "timed_events",
            F.col("_q")[0].alias("lag_p50_seconds"),
            F.col("_q")[1].alias("lag_p95_seconds"),
            F.col("_q")[2].alias("lag_p99_seconds"),
        )
    )
