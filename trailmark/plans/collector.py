"""Jobs over the collector's request log and the CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmark.operators import collector
from trailmark.operators.raw_files import raw_file_stats as file_stats
from trailmark.sources import events as event_files
from trailmark.sources.tables import read_table
from trailmark.sources.topic import Topic, publish_messages, read_messages_batch
from trailmark.streaming import daily, ingest
from trailmark.streaming.zones import Zones
from trailmark.workspace import new_dir

EVENT_TOPIC = "clickstream.events"


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "requests")


BEACON_PAYLOADS_SQL = """
SELECT request_id, body AS value FROM requests WHERE method = 'POST' AND path = '/e' AND octet_length(body) >= 1
"""


def beacon_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beacon requests and their bodies, JSON or not."""
    return collector.beacon_payloads(_requests(spark, tables_dir))


def pixel_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pixel requests with their query strings as JSON objects of strings."""
    return collector.pixel_payloads(_requests(spark, tables_dir))


def collect_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beacon bodies and pixel query strings as one payload feed."""
    return collector.collect_payloads(_requests(spark, tables_dir))


def request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per method, path and what the collector made of them."""
    return collector.request_outcomes(_requests(spark, tables_dir))


def collect_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every payload of the request log to the event topic under a
    fresh key; read the topic back."""
    topic = Topic(name=EVENT_TOPIC, path=new_dir(spark, "topic"))
    publish_messages(collector.collect_payloads(_requests(spark, tables_dir)), topic, value_col="payload")
    return read_messages_batch(spark, topic).select("topic", "key", "value")


def requests_to_final(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deployed chain end to end: request log to topic, topic to raw zone,
    raw zone to the final table (and the archive)."""
    root = new_dir(spark, "chain")
    topic = Topic(name=EVENT_TOPIC, path=f"{root}/topic")
    zones = Zones(f"{root}/zones")
    publish_messages(collector.collect_payloads(_requests(spark, tables_dir)), topic, value_col="payload")
    ingest.run_to_end(ingest.ingest_stream(spark, topic, zones, ingest.BOUNDED))
    daily.promote_events(spark, zones)
    return event_files.read_final(spark, zones.final, view_name=None)


def load_test_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV export lines as load-test beacon bodies."""
    return collector.load_test_payloads(read_table(spark, tables_dir, "csv_lines")).select(
        "file", "line_no", "payload"
    )


def raw_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw-zone file: lines, blank lines, events yielded, routable events."""
    return file_stats(read_table(spark, tables_dir, "raw_lines"))

