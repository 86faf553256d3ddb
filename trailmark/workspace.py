"""Where jobs put the folders they create.

Jobs that stage results (zones, checkpoints, read-back tables) write under the
shared folder the cluster names in ``spark.checkpoint.dir``.  Only a local
session without that setting gets a private temporary folder, which is then
registered as its checkpoint folder so that later calls agree.
"""

from __future__ import annotations

import atexit
import contextlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, without a trailing slash."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="trailmark-")
    sc.setCheckpointDir(folder)
    return folder


def new_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder."""
    path = f"{shared_dir(spark)}/trailmark/{name}-{uuid.uuid4().hex}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    _made[path] = (folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder)
    return path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the shared folder and read
    it back, cutting its lineage.

    Unlike an eager ``checkpoint()``, which computes its input once to count
    and again to write, the input is computed exactly once, and a lost
    executor re-reads files instead of recomputing the plan.
    """
    path = new_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def remove(path: str) -> None:
    """Delete a folder that ``new_dir`` named in this process."""
    if path not in _made:
        raise ValueError(f"not a folder of this process: {path}")
    files, folder = _made.pop(path)
    files.delete(folder, True)


class Scratch:
    """Intermediate tables of one job, deleted when the job is done.

    ``with Scratch(spark) as scratch:`` deletes at the end of the block every
    table written by ``scratch.table`` in it, so a job leaves nothing behind
    but what its result reads.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and read it back, as ``materialize`` does."""
        path = new_dir(self.spark, name)
        self.paths.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_before(self, n: int) -> None:
        """Delete all but the last ``n`` tables, for loops that replace one."""
        while len(self.paths) > n:
            remove(self.paths.pop(0))

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self.drop_before(0)


def _remove_rest() -> None:
    """Tables that returned results read live until the process ends."""
    for path in list(_made):
        with contextlib.suppress(Exception):
            remove(path)


#: Hadoop file system and path of every folder that this process named.
_made: dict[str, tuple] = {}
atexit.register(_remove_rest)
