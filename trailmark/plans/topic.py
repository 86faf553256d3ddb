"""Jobs over the message topic.

The stored ``messages`` table is the topic's record layout; streaming jobs
read it as a file-backed topic, the same code that runs on Kafka when the
topic has servers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailmark.operators import codec, topic as topic_ops
from trailmark.schema import EVENT_FIELDS, EVENT_SCHEMA
from trailmark.sources import events as event_files
from trailmark.sources.tables import read_table, stream_path
from trailmark.sources.topic import Topic, read_messages_batch
from trailmark.sources.topic import publish_messages as publish
from trailmark.sources.topic import read_messages as subscribe
from trailmark.streaming import ingest, live, resent
from trailmark.streaming.zones import Zones
from trailmark.workspace import new_dir

EVENT_TOPIC = "clickstream.events"
REPLAY_TOPIC = "clickstream.replay"


def stored_topic(tables_dir: str, name: str = EVENT_TOPIC) -> Topic:
    """The stored ``messages`` table as a file-backed topic."""
    return Topic(name=name, path=stream_path(tables_dir, "messages"))


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "messages")


def decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message value parsed into one flat event row."""
    return codec.decode_events(_messages(spark, tables_dir))


def decode_events_coerce_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages, reading quoted coordinates too."""
    return codec.decode_events(_messages(spark, tables_dir), coerce_numbers=True)


def decode_events_keep_unparsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages with the text of values that are not one JSON object."""
    return codec.decode_events(_messages(spark, tables_dir), keep_unparsed=True)


READ_MESSAGES_SQL = 'SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM messages'


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribe to the topic, land every record unchanged, read them back."""
    out = new_dir(spark, "records")
    query = (
        subscribe(spark, stored_topic(tables_dir))
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{out}/records")
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out}/records").select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType"
    )


def publish_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Republish every non-null payload to a replay topic; read the topic back."""
    target = Topic(name=REPLAY_TOPIC, path=new_dir(spark, "topic"))
    publish(_messages(spark, tables_dir), target)
    return read_messages_batch(spark, target).select("topic", "key", "value")


def ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the whole topic into the raw zone as one bounded run of the
    ingest query; read the raw zone back."""
    zones = Zones(new_dir(spark, "zones"))
    ingest.run_to_end(ingest.ingest_stream(spark, stored_topic(tables_dir), zones, ingest.BOUNDED))
    return event_files.read_events_json(spark, zones.raw)


def deduplicated_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the topic, landing records that were sent several times once; read the raw zone back."""
    zones = Zones(new_dir(spark, "zones"))
    ingest.run_to_end(resent.deduplicated_ingest_stream(spark, stored_topic(tables_dir), zones, ingest.BOUNDED))
    return event_files.read_events_json(spark, zones.raw)


REJECTED_ZONE_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields + [T.StructField("missing", T.ArrayType(T.StringType()), True)]
)


def validated_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest with required-field checks; both zones read back."""
    zones = Zones(new_dir(spark, "zones"))
    for query in ingest.validated_ingest_stream(spark, stored_topic(tables_dir), zones, ingest.BOUNDED):
        ingest.run_to_end(query)
    valid = event_files.read_events_json(spark, zones.raw).select(
        *EVENT_FIELDS, F.array().cast("array<string>").alias("missing"), F.lit("raw").alias("zone")
    )
    rejected = event_files.read_events_json(spark, zones.rejected, schema=REJECTED_ZONE_SCHEMA).select(
        *EVENT_FIELDS, "missing", F.lit("rejected").alias("zone")
    )
    return valid.unionByName(rejected)



def malformed_payload_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per payload kind, to size what decoding turns into empty rows."""
    return topic_ops.malformed_payload_counts(_messages(spark, tables_dir))


def unknown_payload_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload keys the event schema drops silently, with record counts."""
    return topic_ops.unknown_payload_keys(_messages(spark, tables_dir))


DUPLICATE_MESSAGES_SQL = """
SELECT key, value, count(*) AS copies, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM messages GROUP BY key, value HAVING count(*) >= 2
"""


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records sent more than once: same key and value at several offsets."""
    return topic_ops.duplicate_messages(_messages(spark, tables_dir))


TOPIC_PARTITION_OFFSETS_SQL = """
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM messages GROUP BY topic, "partition"
"""


def topic_partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, offset range, gaps and time range."""
    return topic_ops.topic_partition_offsets(_messages(spark, tables_dir))


def _run_live(spark: SparkSession, tables_dir: str, start) -> str:
    out = new_dir(spark, "live")
    query = start(spark, stored_topic(tables_dir), f"{out}/changes", f"{out}/checkpoint", ingest.BOUNDED)
    ingest.run_to_end(query)
    return f"{out}/changes"


def windowed_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute window counts kept live over the topic, read at the end."""
    return live.read_windowed_counts(spark, _run_live(spark, tables_dir, live.start_windowed_counts))


def type_action_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and sessions per type and action kept live over the topic."""
    return live.read_type_action_counts(spark, _run_live(spark, tables_dir, live.start_type_action_counts))


def session_windows_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity windows per session id kept live over the topic."""
    return live.read_session_windows(spark, _run_live(spark, tables_dir, live.start_session_slots))
