"""Folder helpers on the Hadoop file system of the session."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import SparkSession

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
IGNORE_LOCALITY = "spark.sql.sources.ignoreDataLocality"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def has_entries(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and holds anything."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and len(fs.listStatus(p)) > 0


def owned_by_stream(spark: SparkSession, path: str) -> bool:
    """Whether a streaming file sink owns ``path``.

    Readers of such a folder only see files the sink committed, so a batch
    append into it would be invisible.
    """
    return exists(spark, f"{path.rstrip('/')}/_spark_metadata")


def refuse_stream_owned(spark: SparkSession, path: str) -> None:
    if owned_by_stream(spark, path):
        raise ValueError(f"{path} is written by a streaming query; batch appends there are not visible")


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files and folders that a glob pattern matches."""
    fs, p = _fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(p) or []]


def read_text(spark: SparkSession, path: str) -> str:
    """A small file as text."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small file that does not exist yet."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new: str) -> None:
    """Gives a folder its new name, in one step where the file system can."""
    fs, p = _fs_and_path(spark, path)
    if not fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new)):
        raise OSError(f"cannot rename {path} to {new}")


@contextlib.contextmanager
def files_listed_together(spark: SparkSession) -> Iterator[None]:
    """Within the block, Spark looks up files in a few tasks for each core.

    A file stream looks up every file that it takes, and again after a restart.  By
    default each file has a task of its own, up to 10,000, whose report to the driver is
    many times larger than what it says of the file.  Where a file's blocks lie is left
    out too: newly landed files are small, and a task reads many of them.
    """
    before = {name: spark.conf.get(name, None) for name in (LISTING_TASKS, IGNORE_LOCALITY)}
    tasks = min(int(before[LISTING_TASKS] or 10_000), 4 * spark.sparkContext.defaultParallelism)
    spark.conf.set(LISTING_TASKS, str(tasks))
    spark.conf.set(IGNORE_LOCALITY, "true")
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
