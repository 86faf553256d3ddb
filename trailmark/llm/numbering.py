"""Gapless numbers for the rows of very large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task numbers at a time, about.
BUCKET_ROWS = 50_000


def number_rows(
    rows: DataFrame, group: str, first: Column, order: list[str], count: int, name: str
) -> DataFrame:
    """Adds ``name``: the row's place in its ``group``, from 0 without gaps.

    Rows with a smaller ``first``, a small whole number, come before the others.
    A group is dealt out to buckets by a hash of ``order``; a bucket's rows are
    numbered in one task and the sizes of earlier buckets are added, so no task
    ever holds a group.  ``count`` is the number of rows, to choose the buckets.
    """
    buckets = max(1, count // BUCKET_ROWS)
    bucket = F.struct(first.alias("first"), F.pmod(F.xxhash64(*order), F.lit(buckets)).alias("b"))
    rows = rows.withColumn("bucket", bucket)
    earlier = Window.partitionBy(group).orderBy("bucket")
    sizes = (
        rows.groupBy(group, "bucket")
        .count()
        .withColumn(
            "before",
            F.coalesce(
                F.sum("count").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
        )
        .drop("count")
    )
    within = F.row_number().over(Window.partitionBy(group, "bucket").orderBy(*order))
    return (
        rows.withColumn("within", within)
        .join(sizes, [group, "bucket"])
        .withColumn(name, F.col("before") + F.col("within") - 1)
        .drop("bucket", "within", "before")
    )
