"""Product sequences that many sessions follow."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.operators.events import with_event_time
from trailmark.workspace import Scratch, materialize

MICROS_PER_HOUR = 3_600_000_000


def frequent_product_sequences(events: DataFrame, min_sessions: int = 5, min_percent: int = 1) -> DataFrame:
    """Sequences of two or more ``products`` that at least ``min_sessions`` sessions and
    ``min_percent`` % of all sessions with products follow, with the number of ``sessions``.

    A session follows a sequence when it has rows with these products in this order at
    strictly later times; other rows may lie between them.  Sequences may be of any length
    and may repeat a product.

    Sequences grow by one product a turn.  A table holds, for each session and frequent
    sequence that it follows, the earliest time at which the session completes it.  Two such
    rows of a session that overlap in all but their first and last product propose the next
    longer one, so products and sequences that few sessions share are never extended.
    """
    touches = with_event_time(events).where("sid is not null and productId <> '' and event_time is not null")
    touches = touches.select("sid", F.col("productId").alias("product"), F.unix_micros("event_time").alias("us"))
    with Scratch(events.sparkSession) as scratch:
        # Times are kept by the hour, so that a very busy session has no endless list.
        times = scratch.table(
            touches.groupBy("sid", "product", F.floor(F.col("us") / MICROS_PER_HOUR).alias("hour")).agg(
                F.sort_array(F.collect_set("us")).alias("times")
            ),
            "touches",
        )
        sessions = times.select("sid").distinct().count()
        enough = max(min_sessions, -(-sessions * min_percent // 100))
        followed = times.groupBy("sid", F.array("product").alias("products")).agg(F.min(F.get("times", F.lit(0))).alias("us"))
        levels = []
        while True:
            followed = scratch.table(followed, "followed")
            counted = followed.groupBy("products").agg(F.count("*").alias("sessions"))
            frequent = materialize(counted.where(F.col("sessions") >= enough), "sequences")
            levels.append(frequent)
            if frequent.isEmpty():
                break
            followed = _longer(followed.join(frequent.select("products"), "products"), times)
        found = reduce(DataFrame.unionByName, levels)
        return found.where(F.size("products") > 1)


def _longer(followed: DataFrame, times: DataFrame) -> DataFrame:
    """For each session, the sequences longer by one that it follows, and since when."""
    length = F.size("products")
    first = followed.select("sid", "products", "us", F.slice("products", F.lit(2), length - 1).alias("shared"))
    then = followed.select(
        "sid", F.slice("products", F.lit(1), length - 1).alias("shared"), F.element_at("products", -1).alias("product")
    )
    later = F.filter("times", lambda time: time > F.col("us"))
    return (
        first.join(then, ["sid", "shared"])
        .join(times, ["sid", "product"])
        .where(F.element_at("times", -1) > F.col("us"))
        .groupBy("sid", F.concat("products", F.array("product")).alias("products"))
        .agg(F.min(F.get(later, F.lit(0))).alias("us"))
    )
