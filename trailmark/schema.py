"""The event definition and the record layouts around it.

One event is a flat record of eleven fields.  The first nine are required by
the event definition, but nothing upstream enforces that: any field may be null once a
payload has been parsed, so every field here is nullable and
``operators.events.validate_events`` does the checking.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Event fields in stream order (the order of the documented event definition).
EVENT_FIELDS = [
    "sid",
    "channel",
    "timestamp",
    "culture",
    "action",
    "type",
    "ipAddress",
    "latitude",
    "longitude",
    "productId",
    "searchQuery",
]

# Fields the event definition requires, in the order a rejection lists them.
REQUIRED_FIELDS = EVENT_FIELDS[:9]

# Column order of CSV event exports.
CSV_FIELDS = [
    "sid",
    "productId",
    "searchQuery",
    "channel",
    "action",
    "type",
    "timestamp",
    "culture",
    "ipAddress",
    "latitude",
    "longitude",
]

FLOAT_FIELDS = ("latitude", "longitude")

EVENT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.FloatType() if name in FLOAT_FIELDS else T.StringType(), True)
        for name in EVENT_FIELDS
    ]
)

# Same fields with the coordinates kept as text, for lenient decoding.
EVENT_TEXT_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in EVENT_FIELDS])

# Every CSV cell as text, in export order; numbers are converted after parsing.
CSV_TEXT_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in CSV_FIELDS])

CSV_TEXT_DDL = ", ".join(f"`{name}` STRING" for name in CSV_FIELDS)

# Records as a Kafka source delivers them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# The collector's request log.
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("method", T.StringType(), True),
        T.StructField("path", T.StringType(), True),
        T.StructField("query", T.StringType(), True),
        T.StructField("body", T.BinaryType(), True),
        T.StructField("remote_addr", T.StringType(), True),
        T.StructField("user_agent", T.StringType(), True),
    ]
)

# Strict RFC 8259 parsing: no single quotes, no NaN or Infinity tokens.  A
# payload that is not JSON therefore decodes to an all-null row instead of a
# half-guessed one.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}
