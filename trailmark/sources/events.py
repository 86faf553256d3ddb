"""Event files: JSON Lines zones, the final per-type table, CSV exports."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailmark.functions.payload import DECIMAL_NUMBER
from trailmark.functions.timeparse import routable
from trailmark.operators.raw_files import parse_json_lines
from trailmark.schema import (
    CSV_FIELDS,
    CSV_TEXT_SCHEMA,
    EVENT_FIELDS,
    EVENT_SCHEMA,
    FLOAT_FIELDS,
    STRICT_JSON_OPTIONS,
)
from trailmark.sources.compaction import TARGET_BYTES, compact, live_parts
from trailmark.sources.files import has_entries, refuse_stream_owned

FINAL_VIEW = "final_events"

# The final table's rows, and the folders they lie in: run=<write>/type_key=<type>.
FINAL_SCHEMA = StructType([*EVENT_SCHEMA.fields]).add("run", "string").add("type_key", "string")

# File systems allow names of 255 bytes, and escaping a byte takes three.
LONGEST_TYPE_IN_PATH = 80

# Only a line feed ends a line; a carriage return is white space within it.
JSON_LINES_OPTIONS = {**STRICT_JSON_OPTIONS, "lineSep": "\n"}


def read_events_json(
    spark: SparkSession, path: str, schema: StructType | None = EVENT_SCHEMA, **options: str
) -> DataFrame:
    """Scan a JSON Lines folder with a fixed schema; never infers one.

    Names match exactly, unknown keys are ignored, an array line gives one row
    per object in it, a line that is not one JSON value gives an all-null row and
    blank lines give none.  Options go to the reader of the lines.
    """
    if schema is None:
        raise ValueError("a schema is required to read events")
    lines = spark.read.options(**{"lineSep": "\n", **options}).text(path)
    return parse_json_lines(lines.select("value"), schema=schema)


def append_events(events: DataFrame, path: str, **options: str) -> bool:
    """Append rows to a JSON Lines folder; null fields are left out.

    Writes nothing at all, not even a folder, for an empty input, and refuses
    a folder that a streaming sink owns.  Returns whether anything was written.
    """
    refuse_stream_owned(events.sparkSession, path)
    if events.isEmpty():
        return False
    events.write.mode("append").options(**options).json(path)
    return True


def type_key(event_type: Column) -> Column:
    """The folder name of a type: the type itself, or '#' and its SHA-256 where
    the type is too long or means something else as a folder name."""
    plain = (
        (F.octet_length(event_type) <= LONGEST_TYPE_IN_PATH)
        & ~event_type.startswith("#")
        & ~event_type.contains("\0")
        & (event_type != "__HIVE_DEFAULT_PARTITION__")
    )
    return F.when(plain, event_type).otherwise(F.concat(F.lit("#"), F.sha2(event_type, 256)))


def write_run(events: DataFrame, path: str, run: str | int, **options: str) -> None:
    """Write the routable events as one run of the final table, replacing what
    an earlier attempt at the same run left."""
    routed = events.where(routable("type")).select(*EVENT_FIELDS, type_key(F.col("type")).alias("type_key"))
    routed.write.mode("overwrite").partitionBy("type_key").options(**options).json(f"{path}/run={run}")


def write_by_type(events: DataFrame, path: str, **options: str) -> bool:
    """Append each event under the part of the final table for its type.

    One partitioned write, whatever the number of types; no shuffle.  Types
    come from the data; their folders' names escape path characters, so '../x'
    or 'a/b' stay inside the table, and the rows keep the type as it is.  Rows
    whose type is null or empty are not written.  Returns whether anything was
    written.
    """
    refuse_stream_owned(events.sparkSession, path)
    if events.where(routable("type")).isEmpty():
        return False
    write_run(events, path, uuid.uuid4().hex, **options)
    return True


def read_final(
    spark: SparkSession,
    path: str,
    types: list[str] | None = None,
    view_name: str | None = FINAL_VIEW,
    **options: str,
) -> DataFrame:
    """The final table as one DataFrame, fields in event order.

    With ``types`` only the folders of those types are scanned (a partition
    filter).  The result is registered as a temporary view for SQL unless
    ``view_name`` is None.
    """
    table = _final_folders(spark, path, **options).where(live_parts(spark, path))
    if types is not None:
        folders = [type_key(F.lit(t).cast("string")) for t in types]
        table = table.where(F.col("type_key").isin(*folders) & F.col("type").isin(*types))
    table = table.select(*EVENT_FIELDS)
    if view_name:
        table.createOrReplaceTempView(view_name)
    return table


def _final_folders(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """The rows of all folders, with the columns the folders stand for."""
    return spark.read.schema(FINAL_SCHEMA).options(**{**JSON_LINES_OPTIONS, **options}).json(path)


def compact_final(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES, **options: str) -> str | None:
    """Routine maintenance: joins the small files that daily runs leave for each type
    into files of about the target size; rows and types stay as they are.

    A type whose data fit the target gets one file.  Safe to stop at any step and to
    repeat; runs may be appended meanwhile.  Returns the new run's name, or None if
    there was nothing to join.
    """
    return compact(spark, path, _final_folders(spark, path, **options), target_bytes)


def replay_into(events: DataFrame, dest: str, **options: str) -> bool:
    """Write events by type into a new table; refuses a destination that
    already holds anything."""
    if has_entries(events.sparkSession, dest):
        raise ValueError(f"{dest} already holds a table")
    return write_by_type(events, dest, **options)


# Timestamps in JSON zones keep microseconds.
JSON_TIME_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def quarantine(rejected: DataFrame, path: str, **options: str) -> bool:
    """Append rejected rows, with what they lack, to a quarantine folder."""
    return append_events(rejected, path, **{**JSON_TIME_OPTIONS, **options})


def read_quarantine(spark: SparkSession, path: str, schema: StructType, **options: str) -> DataFrame:
    return spark.read.schema(schema).options(**{**JSON_TIME_OPTIONS, **options}).json(path)


# Standard CSV both ways: double quotes, a doubled quote inside quotes, no
# trimming; an empty cell is null.
CSV_READ_OPTIONS = {"header": "false", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # One task reads a whole file when fields may hold line breaks.
    "maxRecordsPerFile": "1000000",
}


def _csv_number(cell):
    return F.when(cell.rlike(DECIMAL_NUMBER), cell.try_cast("float"))


def read_events_csv(
    spark: SparkSession, path: str, line_breaks_in_fields: bool = False, **options: str
) -> DataFrame:
    """Read CSV event exports, binding cells by export column order.

    Headers, repeated header lines and blank lines give no row; missing
    trailing cells are null and extra cells dropped; an empty cell is null;
    coordinates that are not numbers are null.  Records are lines, unless
    ``line_breaks_in_fields`` is set, as exports by ``write_events_csv`` need:
    then quoted fields may hold line breaks, and files are not split.
    """
    if line_breaks_in_fields:
        options = {"multiLine": "true", "lineSep": "\n", **options}
    raw = spark.read.schema(CSV_TEXT_SCHEMA).options(**{**CSV_READ_OPTIONS, **options}).csv(path)
    is_header = F.lit(True)
    for name in CSV_FIELDS:
        is_header = is_header & F.col(name).eqNullSafe(F.lit(name))
    return raw.where(~is_header).select(
        *[_csv_number(F.col(n)).alias(n) if n in FLOAT_FIELDS else F.col(n) for n in EVENT_FIELDS]
    )


def write_events_csv(events: DataFrame, path: str, **options: str) -> None:
    """Export events as CSV in export column order, header in every file,
    null as an empty cell, nothing trimmed.  Fields holding a line break read
    back with ``line_breaks_in_fields``; the CSV parser drops NUL characters."""
    events.select(*CSV_FIELDS).write.options(**{**CSV_WRITE_OPTIONS, **options}).csv(path)
