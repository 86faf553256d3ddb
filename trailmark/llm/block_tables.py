"""Tables of packed blocks that a job joins again and again without moving them.

A block is one row with a whole number in ``block``.  The tables of one job are all
laid out in the same buckets of that number, so Spark joins or cogroups them bucket by
bucket: only what is new moves, and the blocks themselves stay where they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from trailmark.workspace import new_dir, remove

#: Spark's default limit on the buckets of a table.
MOST_BUCKETS = 100_000


class BlockTables:
    """The tables of one job, under the shared folder.  They are deleted at the end of
    a ``with`` block, or else when the process ends."""

    def __init__(self, spark: SparkSession, buckets: int):
        self.spark = spark
        self.buckets = max(1, min(buckets, MOST_BUCKETS))
        self.paths: list[str] = []

    def keep(self, blocks: DataFrame, name: str) -> DataFrame:
        """Writes ``blocks`` once, without a shuffle, and reads them back."""
        path, table = new_dir(self.spark, name), f"trailmark_{uuid.uuid4().hex}"
        self.paths.append(path)
        blocks.write.bucketBy(self.buckets, "block").option("path", path).saveAsTable(table, format="parquet")
        kept = self.spark.table(table)
        # The name was only needed to learn of the buckets; this leaves the files.
        self.spark.sql(f"DROP TABLE {table}")
        return kept

    def drop(self, at: int) -> None:
        """Deletes the table kept at this place, for loops that replace one."""
        remove(self.paths.pop(at))

    def __enter__(self) -> BlockTables:
        return self

    def __exit__(self, *_: object) -> None:
        while self.paths:
            self.drop(-1)
