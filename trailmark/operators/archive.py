"""Checks of the archive against the raw zone, line by line.

Both tables have ``file`` and ``line``.  Names and lines compare exactly; a line that a
file holds twice must be archived twice.  Lines are compared by their SHA-256, so that
only digests and counts are shuffled.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _covered(raw: DataFrame, archive: DataFrame, *more: Column) -> DataFrame:
    """Per raw file: ``lines``, ``missing_lines`` and the further aggregates."""

    def lines(table: DataFrame, in_raw: int, landed: Column) -> DataFrame:
        digest = F.sha2(F.col("line"), 256).alias("digest")
        return table.select("file", digest, F.lit(in_raw).alias("in_raw"), landed.alias("landed_at"))

    landed_at = F.col("landed_at") if "landed_at" in raw.columns else F.lit(None)
    both = lines(raw, 1, landed_at.cast("timestamp")).unionAll(lines(archive, 0, F.lit(None).cast("timestamp")))
    counted = both.groupBy("file", "digest").agg(
        F.sum("in_raw").alias("raw"),
        F.sum(1 - F.col("in_raw")).alias("archived"),
        F.max("landed_at").alias("landed_at"),
    )
    missing = F.greatest(F.col("raw") - F.col("archived"), F.lit(0))
    return (
        counted.groupBy("file")
        .agg(F.sum("raw").alias("lines"), F.sum(missing).alias("missing_lines"), *more)
        .where("lines > 0")
    )


def archive_coverage(raw: DataFrame, archive: DataFrame) -> DataFrame:
    """Per raw file: its ``lines``, how many of them the archive lacks under the same
    file name (``missing_lines``), and whether that is none (``complete``).  What the
    archive holds beyond the raw file changes nothing."""
    covered = _covered(raw, archive)
    return covered.select("file", "lines", "missing_lines", (F.col("missing_lines") == 0).alias("complete"))


def expirable_files(raw: DataFrame, archive: DataFrame, now: datetime, keep: timedelta) -> DataFrame:
    """Raw files that landed before ``now`` less ``keep`` and that the archive holds
    whole, with when they landed, for storage rules to expire.  Deletes nothing."""
    covered = _covered(raw, archive, F.max("landed_at").alias("landed_at"))
    old = F.col("landed_at") < F.lit(now - keep)
    return covered.where(old & (F.col("missing_lines") == 0)).select("file", "landed_at")
