"""The collector's request handling, as jobs over a request log.

A beacon is ``POST /e`` with a body of at least one byte; its payload is the
body, JSON or not.  A pixel is ``GET /pixel``; its payload is the query string
as a JSON object of strings.  Method and path compare exactly.  Everything
else yields nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.functions.querystring import has_kept_pair, query_string_payload
from trailmark.schema import CSV_FIELDS, CSV_TEXT_DDL, EVENT_FIELDS


def _is_beacon_route() -> Column:
    return (F.col("method") == "POST") & (F.col("path") == "/e")


def _is_pixel_route() -> Column:
    return (F.col("method") == "GET") & (F.col("path") == "/pixel")


def _has_body() -> Column:
    return F.coalesce(F.octet_length("body") >= 1, F.lit(False))


def beacon_payloads(requests: DataFrame) -> DataFrame:
    """Beacon requests and their bodies as ``value``."""
    return requests.where(_is_beacon_route() & _has_body()).select(
        "request_id", F.col("body").alias("value")
    )


def pixel_payloads(requests: DataFrame) -> DataFrame:
    """Pixel requests whose query keeps a pair, as JSON text ``payload``."""
    return requests.where(_is_pixel_route() & has_kept_pair("query")).select(
        "request_id", query_string_payload("query").alias("payload")
    )


def collect_payloads(requests: DataFrame) -> DataFrame:
    """Beacon and pixel payloads as one feed (``request_id, source, payload``).

    One scan and one projection; repeated requests stay repeated.
    """
    beacon = _is_beacon_route() & _has_body()
    pixel_json = query_string_payload("query")
    candidates = requests.where(beacon | (_is_pixel_route() & has_kept_pair("query")))
    return candidates.select(
        "request_id",
        F.when(beacon, F.lit("beacon")).otherwise(F.lit("pixel")).alias("source"),
        F.when(beacon, F.col("body")).otherwise(pixel_json.cast("binary")).alias("payload"),
    )


def request_outcomes(requests: DataFrame) -> DataFrame:
    """Requests per method, path and what the collector made of them."""
    outcome = (
        F.when(_is_beacon_route() & _has_body(), F.lit("beacon"))
        .when(_is_beacon_route(), F.lit("empty_body"))
        .when(_is_pixel_route() & has_kept_pair("query"), F.lit("pixel"))
        .when(_is_pixel_route(), F.lit("pixel_empty"))
        .otherwise(F.lit("ignored"))
    )
    return (
        requests.groupBy("method", "path", outcome.alias("outcome"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )


# Standard CSV: comma, double quotes, a doubled quote inside quotes.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

_QUOTED_SECTION = r'"[^"]*"'


def csv_cell_count(line: Column) -> Column:
    """Number of cells on a CSV line (commas outside quotes, plus one)."""
    return F.size(F.split(F.regexp_replace(line, _QUOTED_SECTION, ""), ",", -1))


def load_test_payloads(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """CSV export lines as load-test beacon bodies.

    A data line has exactly eleven cells and is not the header.  The payload
    holds all eleven keys with string values (an empty cell gives ""), and
    ``action`` gets a leading space, which is what the load test sends.
    """
    header = ",".join(CSV_FIELDS)
    line = F.regexp_replace(F.col(line_col), "\r$", "")
    cells = F.from_csv(line, F.lit(CSV_TEXT_DDL), CSV_OPTIONS)
    values = []
    for name in EVENT_FIELDS:
        text = F.coalesce(cells.getField(name), F.lit(""))
        if name == "action":
            text = F.concat(F.lit(" "), text)
        values.append(text.alias(name))
    others = [c for c in lines.columns if c != line_col]
    return (
        lines.withColumn("_line", line)
        .where((csv_cell_count(F.col("_line")) == len(CSV_FIELDS)) & (F.col("_line") != header))
        .select(*others, F.to_json(F.struct(*values)).alias("payload"))
    )


def as_beacon_requests(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Payloads as ``POST /e`` requests, ready for the collector jobs."""
    return payloads.select(
        F.lit("POST").alias("method"),
        F.lit("/e").alias("path"),
        F.lit(None).cast("string").alias("query"),
        F.col(payload_col).cast("binary").alias("body"),
    )
