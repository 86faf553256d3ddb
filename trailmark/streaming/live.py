"""Live aggregations over the topic.

Each keeps its groups in the state store with no watermark, so no event is
dropped for arriving late, and emits only the groups a micro-batch changed
(update mode).  The changes of micro-batch N are written to
``<out>/epoch=N``; a retried batch overwrites its own folder, so the
changelog is exactly-once.  ``latest`` folds the changelog into the current
state: the newest row of each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailmark.functions.timeparse import event_time, routable
from trailmark.operators.codec import decode_events
from trailmark.operators.sessions import session_slots, windows_from_slots
from trailmark.sources.topic import Topic, read_messages


def start_changelog(
    grouped: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Run a streaming aggregation in update mode into an epoch changelog.

    The changelog begins with an epoch without changes, so it can be read before the
    topic has any record.
    """
    nothing = grouped.sparkSession.createDataFrame([], grouped.schema)
    nothing.write.mode("ignore").parquet(f"{out}/epoch=-1")

    def write_epoch(changes: DataFrame, epoch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{out}/epoch={epoch_id}")

    return (
        grouped.writeStream.outputMode("update")
        .foreachBatch(write_epoch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
        .start()
    )


def latest(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """Current value of every group: its row from the newest epoch."""
    changes = spark.read.parquet(out)
    values = [c for c in changes.columns if c not in keys and c != "epoch"]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
    return newest.select(*keys, *[F.col("_v").getField(v).alias(v) for v in values])


def _decoded_stream(spark: SparkSession, topic: Topic) -> DataFrame:
    events = decode_events(read_messages(spark, topic))
    return events.where(routable("type")).withColumn("event_time", event_time("timestamp"))


def windowed_counts_groups(events: DataFrame, minutes: int = 5) -> DataFrame:
    """Events per (event-time window, type, action), windows aligned to the epoch."""
    timed = events.where(F.col("event_time").isNotNull())
    w = F.window("event_time", f"{minutes} minutes")
    return timed.groupBy(
        w.start.alias("window_start"), w.end.alias("window_end"), "type", "action"
    ).agg(F.count(F.lit(1)).alias("events"))


def start_windowed_counts(
    spark: SparkSession, topic: Topic, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Live counts per five-minute window, type and action."""
    return start_changelog(windowed_counts_groups(_decoded_stream(spark, topic)), out, checkpoint, trigger)


def read_windowed_counts(spark: SparkSession, out: str) -> DataFrame:
    current = latest(spark, out, ["window_start", "window_end", "type", "action"])
    return current.select("window_start", "window_end", "type", "action", "events")


def start_type_action_counts(
    spark: SparkSession, topic: Topic, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Live events per (type, action, sid).  Distinct sessions are not an
    incremental aggregate, so the state keeps per-session counts and the
    reader sums them."""
    groups = _decoded_stream(spark, topic).groupBy("type", "action", "sid").agg(
        F.count(F.lit(1)).alias("events")
    )
    return start_changelog(groups, out, checkpoint, trigger)


def read_type_action_counts(spark: SparkSession, out: str) -> DataFrame:
    current = latest(spark, out, ["type", "action", "sid"])
    return current.groupBy("type", "action").agg(
        F.sum("events").cast("long").alias("events"), F.count("sid").alias("sessions")
    )


def start_session_slots(
    spark: SparkSession,
    topic: Topic,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    gap_minutes: float = 30.0,
) -> StreamingQuery:
    """Live per-(sid, slot) summaries from which activity windows follow."""
    timed = _decoded_stream(spark, topic).where(
        F.col("sid").isNotNull() & F.col("event_time").isNotNull()
    )
    return start_changelog(session_slots(timed, gap_minutes), out, checkpoint, trigger)


def read_session_windows(spark: SparkSession, out: str, gap_minutes: float = 30.0) -> DataFrame:
    return windows_from_slots(latest(spark, out, ["sid", "slot"]), gap_minutes)
