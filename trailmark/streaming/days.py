"""The final table by event day: a columnar copy for readers who need only some days.

A row belongs to the day of its event time, however late it landed.  Each run writes a
folder of its own with one part per day, so late rows join days that are already
published, and a repeated run replaces what its first attempt left.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailmark.functions.timeparse import event_time
from trailmark.schema import EVENT_FIELDS, EVENT_SCHEMA
from trailmark.sources.compaction import COMPACTED
from trailmark.sources.events import FINAL_SCHEMA, JSON_LINES_OPTIONS
from trailmark.sources.files import files_listed_together
from trailmark.streaming.daily import MAX_FILE_AGE
from trailmark.streaming.ingest import BOUNDED, run_to_end
from trailmark.streaming.zones import Zones

DAYS_SCHEMA = (
    StructType([*EVENT_SCHEMA.fields]).add("event_time", "timestamp").add("run", "string").add("event_date", "date")
)


def publish_event_days(spark: SparkSession, zones: Zones, **options: str) -> None:
    """Adds to ``zones.days`` the final table's rows that no earlier run took.

    Rows without a readable event time are kept, with a null day.  Rows that
    compaction copied are not taken again.  Days of very different sizes are written in
    files of a like size, since Spark splits large days and joins small ones.
    """

    def publish(rows: DataFrame, batch: int) -> None:
        # Days count from the epoch, whatever the session's time zone.
        days = F.floor(F.unix_micros("event_time") / F.lit(86_400_000_000)).cast("int")
        dated = rows.withColumn("event_time", event_time("timestamp")).withColumn(
            "event_date", F.date_from_unix_date(days)
        )
        by_day = dated.hint("rebalance", "event_date")
        by_day.write.mode("overwrite").partitionBy("event_date").parquet(f"{zones.days}/run={batch}")

    take_new_rows(spark, zones, "days", publish, **options)


def take_new_rows(
    spark: SparkSession, zones: Zones, job: str, take: Callable[[DataFrame, int], None], **options: str
) -> None:
    """Calls ``take`` with the final table's rows that no earlier run of ``job`` took, and
    the number of the batch.  A run that stopped half-way takes its batch again, under the
    same number.  Rows that compaction copied are not taken again."""
    stream = spark.readStream.schema(FINAL_SCHEMA).options(
        **{**JSON_LINES_OPTIONS, "maxFileAge": MAX_FILE_AGE, **options}
    )
    with files_listed_together(spark):
        query = (
            stream.json(zones.final)
            .where(~F.col("run").startswith(COMPACTED))
            .select(*EVENT_FIELDS)
            .writeStream.foreachBatch(take)
            .option("checkpointLocation", zones.checkpoint(job))
            .trigger(**BOUNDED)
            .start()
        )
        run_to_end(query)


def read_event_days(
    spark: SparkSession, path: str, first: date | None = None, last: date | None = None
) -> DataFrame:
    """The published rows, with ``event_time`` and ``event_date``.  With a ``first`` or
    ``last`` day only the folders of the days from and up to these are read."""
    rows = spark.read.schema(DAYS_SCHEMA).parquet(path)
    if first is not None:
        rows = rows.where(F.col("event_date") >= F.lit(first))
    if last is not None:
        rows = rows.where(F.col("event_date") <= F.lit(last))
    return rows.select(*EVENT_FIELDS, "event_time", "event_date")
