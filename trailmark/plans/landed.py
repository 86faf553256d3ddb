"""Jobs over the landed events: what the daily job receives before routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailmark.operators import codec, events
from trailmark.schema import EVENT_FIELDS, EVENT_SCHEMA
from trailmark.sources import events as event_files
from trailmark.sources.tables import read_table, stream_table
from trailmark.streaming import ingest
from trailmark.workspace import new_dir

LANDED_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("landed_at", T.TimestampType(), True)])
REJECTED_SCHEMA = T.StructType(
    LANDED_SCHEMA.fields + [T.StructField("missing", T.ArrayType(T.StringType()), True)]
)

MISSING_SQL = (
    "list_filter([CASE WHEN sid IS NULL THEN 'sid' END, CASE WHEN channel IS NULL THEN 'channel' END, "
    "CASE WHEN \"timestamp\" IS NULL THEN 'timestamp' END, CASE WHEN culture IS NULL THEN 'culture' END, "
    "CASE WHEN action IS NULL THEN 'action' END, CASE WHEN type IS NULL THEN 'type' END, "
    "CASE WHEN ipAddress IS NULL THEN 'ipAddress' END, CASE WHEN latitude IS NULL THEN 'latitude' END, "
    "CASE WHEN longitude IS NULL THEN 'longitude' END], lambda x: x IS NOT NULL)"
)


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_events")


def _event_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _landed(spark, tables_dir).select(*EVENT_FIELDS)


FILTER_BY_TYPE_SQL = "SELECT * FROM landed_events WHERE type = 'search'"


def filter_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events of type 'search', exact match."""
    return events.filter_by_type(_landed(spark, tables_dir), "search")


VALIDATE_EVENTS_SQL = f"SELECT *, {MISSING_SQL} AS missing FROM landed_events"


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events marked with the required fields they lack."""
    return events.validate_events(_landed(spark, tables_dir))


REJECTED_EVENTS_SQL = f"SELECT * FROM ({VALIDATE_EVENTS_SQL}) WHERE len(missing) > 0"


def rejected_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected events written to a quarantine folder and read back."""
    quarantine = new_dir(spark, "quarantine")
    if not event_files.quarantine(events.rejected_events(_landed(spark, tables_dir)), quarantine):
        return spark.createDataFrame([], REJECTED_SCHEMA)
    return event_files.read_quarantine(spark, quarantine, REJECTED_SCHEMA)


NORMALIZE_SEARCH_SQL = """
SELECT sid, channel, "timestamp", culture, action, type, ipAddress, latitude, longitude,
       CASE WHEN type = 'search' AND searchQuery IS NULL THEN NULL ELSE productId END AS productId,
       CASE WHEN type = 'search' AND searchQuery IS NULL THEN 'unspecified' ELSE searchQuery END AS searchQuery,
       landed_at
FROM landed_events
"""


def normalize_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search events without a query get 'unspecified' and lose their product."""
    return events.normalize_search(_landed(spark, tables_dir), F.lit("unspecified"))


DISTINCT_TYPES_SQL = "SELECT DISTINCT type FROM landed_events"


def distinct_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct event types present, null included."""
    return events.distinct_types(_landed(spark, tables_dir))


EVENTS_PRESENT_SQL = """
SELECT 'all' AS selection, EXISTS (SELECT 1 FROM landed_events) AS present
UNION ALL
SELECT 'none', EXISTS (SELECT 1 FROM landed_events WHERE type = 'never-a-type')
"""


def events_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the whole table, and a selection matching nothing, have rows.

    Each probe reads at most one row."""
    landed = _landed(spark, tables_dir)

    def probe(name: str, selection: DataFrame) -> DataFrame:
        return selection.limit(1).agg((F.count(F.lit(1)) > 0).alias("present")).select(
            F.lit(name).alias("selection"), "present"
        )

    return probe("all", landed).unionByName(probe("none", events.filter_by_type(landed, "never-a-type")))


TYPE_COUNTS_SQL = """
SELECT type, count(*) AS events, coalesce(type <> '', false) AS routable FROM landed_events GROUP BY type
"""


def type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per exact type value and whether it can be routed."""
    return events.type_counts(_landed(spark, tables_dir))


UNROUTABLE_EVENTS_SQL = "SELECT * FROM landed_events WHERE type IS NULL OR type = ''"


def unroutable_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose type is null or empty: they never reach the final table."""
    return events.unroutable_events(_landed(spark, tables_dir))


DUPLICATE_EVENT_ROWS_SQL = "SELECT *, count(*) AS copies FROM landed_events GROUP BY ALL HAVING count(*) >= 2"


def duplicate_event_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows that occur more than once, with their number of copies."""
    return events.duplicate_rows(_landed(spark, tables_dir))


def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that landed more than an hour after their event time."""
    return events.late_events(_landed(spark, tables_dir))


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events with their parsed event time."""
    return events.with_event_time(_landed(spark, tables_dir))


def sort_by_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events in event-time order, numbered."""
    return events.sort_by_event_time(_landed(spark, tables_dir), extra_keys=["landed_at"])


def encode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events as JSON payloads, to feed a table back into the topic."""
    return codec.encode_events(_landed(spark, tables_dir))


def encode_events_quote_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events as load-test payloads: all keys, every value a string."""
    return codec.encode_events(_landed(spark, tables_dir), quote_all=True)


ENCODE_DECODE_ROUNDTRIP_SQL = (
    'SELECT sid, channel, "timestamp", culture, action, type, ipAddress, latitude, longitude, '
    "productId, searchQuery FROM landed_events"
)


def encode_decode_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events encoded as payloads and decoded again; equals the input."""
    return codec.roundtrip_events(_landed(spark, tables_dir))


FINAL_TABLE_SQL = (
    'SELECT sid, channel, "timestamp", culture, action, type, ipAddress, latitude, longitude, '
    "productId, searchQuery FROM landed_events WHERE type IS NOT NULL AND type <> ''"
)


def write_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route the landed events into a new final table; read it back."""
    final_path = new_dir(spark, "final")
    event_files.write_by_type(_event_fields(spark, tables_dir), final_path)
    return event_files.read_final(spark, final_path, view_name=None)


def read_final(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final table made from the landed events, queried through its view."""
    final_path = new_dir(spark, "final")
    event_files.write_by_type(_event_fields(spark, tables_dir), final_path)
    event_files.read_final(spark, final_path, view_name=event_files.FINAL_VIEW)
    return spark.sql(f"SELECT * FROM {event_files.FINAL_VIEW}")


READ_FINAL_TYPES_SQL = FINAL_TABLE_SQL + " AND type IN ('search', 'ad')"


def read_final_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the 'search' and 'ad' parts of the final table."""
    final_path = new_dir(spark, "final")
    event_files.write_by_type(_event_fields(spark, tables_dir), final_path)
    return event_files.read_final(spark, final_path, types=["search", "ad"], view_name=None)


WRITE_EVENTS_CSV_SQL = (
    "SELECT nullif(sid, '') AS sid, nullif(channel, '') AS channel, nullif(\"timestamp\", '') AS \"timestamp\", "
    "nullif(culture, '') AS culture, nullif(action, '') AS action, nullif(type, '') AS type, "
    "nullif(ipAddress, '') AS ipAddress, latitude, longitude, nullif(productId, '') AS productId, "
    "nullif(searchQuery, '') AS searchQuery FROM landed_events"
)


def write_events_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the landed events as CSV and read the files back."""
    out = new_dir(spark, "csv")
    event_files.write_events_csv(_event_fields(spark, tables_dir), out)
    return event_files.read_events_csv(spark, out, line_breaks_in_fields=True)


def write_raw_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed events into a raw folder as one bounded run (the
    operator's default is the five-minute trigger) and read it back."""
    out = new_dir(spark, "raw")
    stream = stream_table(spark, tables_dir, "landed_events", LANDED_SCHEMA).select(*EVENT_FIELDS)
    ingest.run_to_end(ingest.write_raw_stream(stream, f"{out}/raw", f"{out}/checkpoint", ingest.BOUNDED))
    return event_files.read_events_json(spark, f"{out}/raw")


def ingest_lag_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lag percentiles per day of landing."""
    return events.landing_lag_by_day(_landed(spark, tables_dir))
