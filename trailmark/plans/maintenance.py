"""Upkeep of the zones: compaction, days, and what of the raw zone can expire."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.operators import archive
from trailmark.plans.final_table import EVENT_TIME_SQL, FINAL_SQL
from trailmark.plans.landed import FINAL_TABLE_SQL
from trailmark.schema import EVENT_FIELDS
from trailmark.sources.events import compact_final, read_final, write_by_type
from trailmark.sources.tables import read_table
from trailmark.streaming.active_sessions import rolling_active_sessions, summarize_days
from trailmark.streaming.days import publish_event_days as publish_days
from trailmark.streaming.days import read_event_days
from trailmark.streaming.zones import Zones
from trailmark.workspace import new_dir

#: When the raw zone is checked for files to expire, and how long files stay at least.
NOW = datetime(2024, 12, 11, tzinfo=timezone.utc)
KEEP = timedelta(days=7)


def _promoted_daily(spark: SparkSession, tables_dir: str, final: str) -> Iterator[None]:
    """Appends the landed events to a final table, one run per UTC day of landing."""
    landed = read_table(spark, tables_dir, "landed_events")
    day = F.floor(F.unix_micros("landed_at") / F.lit(86_400_000_000))
    for r in landed.select(day.alias("day")).distinct().orderBy("day").collect():
        write_by_type(landed.where(day == r["day"]).select(*EVENT_FIELDS), final)
        yield


COMPACT_FINAL_TABLE_SQL = FINAL_TABLE_SQL


def compact_final_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final table after daily runs and one compaction."""
    final = new_dir(spark, "final")
    for _ in _promoted_daily(spark, tables_dir, final):
        pass
    compact_final(spark, final)
    return read_final(spark, final, view_name=None)


PUBLISH_EVENT_DAYS_SQL = f"""
SELECT {", ".join(f'"{name}"' for name in EVENT_FIELDS)}, event_time,
       CAST(timezone('UTC', event_time) AS DATE) AS event_date
FROM (SELECT *, {EVENT_TIME_SQL} AS event_time FROM {FINAL_SQL} f)
"""


def publish_event_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final table by event day, published after each daily run."""
    zones = Zones(new_dir(spark, "zones"))
    for _ in _promoted_daily(spark, tables_dir, zones.final):
        publish_days(spark, zones)
    return read_event_days(spark, zones.days)


def sessions_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, weekly and four-weekly active sessions, from summaries that each daily run adds to."""
    zones = Zones(new_dir(spark, "zones"))
    for _ in _promoted_daily(spark, tables_dir, zones.final):
        summarize_days(spark, zones)
    return rolling_active_sessions(spark, zones.sessions)


ARCHIVE_COVERAGE_SQL = """
WITH raw AS (SELECT file, line, count(*) AS n FROM raw_lines GROUP BY ALL),
copied AS (SELECT file, line, count(*) AS n FROM archive_lines GROUP BY ALL)
SELECT file, CAST(sum(raw.n) AS BIGINT) AS lines,
       CAST(sum(greatest(raw.n - coalesce(copied.n, 0), 0)) AS BIGINT) AS missing_lines,
       sum(greatest(raw.n - coalesce(copied.n, 0), 0)) = 0 AS complete
FROM raw LEFT JOIN copied USING (file, line) GROUP BY file
"""


def archive_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw file, whether the archive holds all its lines."""
    tables = (read_table(spark, tables_dir, name) for name in ("raw_lines", "archive_lines"))
    return archive.archive_coverage(*tables)


RAW_ZONE_RETENTION_SQL = f"""
SELECT file, landed_at FROM ({ARCHIVE_COVERAGE_SQL})
JOIN (SELECT file, max(landed_at) AS landed_at FROM raw_lines GROUP BY file) USING (file)
WHERE complete AND landed_at < TIMESTAMPTZ '2024-12-11 00:00:00+00' - INTERVAL 7 DAY
"""


def raw_zone_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw files that are a week old and archived whole, so that they can expire."""
    tables = (read_table(spark, tables_dir, name) for name in ("raw_lines", "archive_lines"))
    return archive.expirable_files(*tables, now=NOW, keep=KEEP)
