"""Stored Parquet tables, one ``<name>.parquet`` per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch scan of one stored table."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_path(tables_dir: str, name: str) -> str:
    """One stored table's path for a file stream, whether the table is a single file
    or a folder of part files.

    Spark takes a plain path for a folder; a pattern may match either.
    """
    return f"{tables_dir.rstrip('/')}/{name}[.]parquet"


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, schema: StructType, **options: str
) -> DataFrame:
    """The same table as an unbounded file stream.

    ``maxFilesPerTrigger`` and other file-source options pass through.
    """
    return spark.readStream.schema(schema).options(**options).parquet(stream_path(tables_dir, name))
