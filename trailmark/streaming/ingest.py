"""Topic to raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailmark.operators.codec import decode_events
from trailmark.operators.events import validate_events
from trailmark.schema import EVENT_FIELDS
from trailmark.sources.files import exists
from trailmark.sources.topic import Topic, read_messages
from trailmark.streaming.zones import Zones

# Land raw files every five minutes, at most this many rows per file.
RAW_TRIGGER = {"processingTime": "5 minutes"}
RAW_MAX_RECORDS_PER_FILE = 100_000


def write_raw_stream(
    events: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_records_per_file: int = RAW_MAX_RECORDS_PER_FILE,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append a stream of events to ``path`` as JSON Lines.

    Null fields are left out of each line.  The file sink's commit log,
    together with ``checkpoint``, makes a restart neither lose nor repeat
    rows.
    """
    writer = (
        events.writeStream.format("json")
        .outputMode("append")
        .option("maxRecordsPerFile", str(max_records_per_file))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or RAW_TRIGGER))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start(path)


def refuse_lost_checkpoint(spark: SparkSession, zones: Zones) -> None:
    """A new checkpoint counts batches from 0, and the raw zone's commit log
    would silently skip those it already has."""
    if exists(spark, f"{zones.raw}/_spark_metadata") and not exists(spark, zones.checkpoint("ingest")):
        raise ValueError(f"{zones.raw} was written with another checkpoint than {zones.checkpoint('ingest')}")


def ingest_stream(
    spark: SparkSession,
    topic: Topic,
    zones: Zones,
    trigger: dict | None = None,
    coerce_numbers: bool = False,
) -> StreamingQuery:
    """Decode topic messages into events and land them in the raw zone.

    One stateless query: no shuffle, one output file set per micro-batch.
    Every message gives a row, undecodable ones an all-null row (written as
    ``{}``), so the raw zone accounts for the whole topic.
    """
    events = decode_events(read_messages(spark, topic), coerce_numbers=coerce_numbers)
    refuse_lost_checkpoint(spark, zones)
    return write_raw_stream(events, zones.raw, zones.checkpoint("ingest"), trigger)


def validated_ingest_stream(
    spark: SparkSession,
    topic: Topic,
    zones: Zones,
    trigger: dict | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Ingest with the documented check: valid events go to the raw zone,
    events lacking a required field go to the rejected zone with ``missing``.

    Two queries over the same topic, each with its own checkpoint, so each
    sink keeps its exactly-once commit log.  The raw zone's checkpoint is that
    of ``ingest_stream``, so a root can change from one to the other.
    """
    refuse_lost_checkpoint(spark, zones)
    checked = validate_events(decode_events(read_messages(spark, topic)))
    valid = checked.where(F.size("missing") == 0).select(*EVENT_FIELDS)
    rejected = checked.where(F.size("missing") > 0)
    q_valid = write_raw_stream(valid, zones.raw, zones.checkpoint("ingest"), trigger)
    q_rejected = write_raw_stream(rejected, zones.rejected, zones.checkpoint("ingest-rejected"), trigger)
    return q_valid, q_rejected


# Process what is available now, in as many micro-batches as the source's
# rate limits ask for, then stop: a bounded run of a continuous query.
BOUNDED = {"availableNow": True}


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a bounded (``availableNow``) query to finish; raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_all_to_end(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Wait for several queries; if one fails, stop the others and raise its error."""
    while True:
        ended = [q for q in queries if not q.isActive]
        for query in ended:
            if query.exception() is not None:
                for other in queries:
                    other.stop()
                raise query.exception()
        if len(ended) == len(queries):
            return
        spark.streams.awaitAnyTermination(timeout=10)
        spark.streams.resetTerminated()
