"""Whole-number vectors in packed blocks, for jobs that visit all of them many times.

Such a job keeps the vectors where they are and writes only what a round finds out
about them: a table with one row for each block, next to the vectors' own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from trailmark.llm.block_tables import BlockTables

BLOCK_ROWS = 4096
#: Blocks for each bucket, which one task works through.
BUCKET_BLOCKS = 64

#: What a block's vectors add to the sum of every group that holds any.
SUMS = "sums array<struct<grp: int, rows: long, total: array<bigint>>>"
SUMS_TYPE = pa.list_(
    pa.struct([("grp", pa.int32()), ("rows", pa.int64()), ("total", pa.list_(pa.int64()))])
)


def all_finite(vector: str) -> Column:
    """Whether the vector is there and has no null, infinite or NaN component."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


@dataclass(frozen=True)
class Layout:
    """How a block holds its vectors: all components, row after row."""

    width: int
    number: np.dtype

    def matrix(self, vectors: pa.Scalar) -> np.ndarray:
        """A block's vectors, a row each."""
        return np.frombuffer(vectors.as_buffer(), self.number).reshape(-1, self.width).astype(np.int64)


def pack_vectors(
    vectors: DataFrame, scale: int, tables: BlockTables, width: int, most: float
) -> tuple[DataFrame, Layout]:
    """A table of ``block``, ``rows`` (an array of structs) and ``vectors``.  Packs ``floor(scale * x)`` of the components x of column ``vector``, beside the
    row's other columns.  Vectors shorter than ``width`` end in zeros; ``most`` is the
    largest size of a component after scaling."""
    number = next(np.dtype(t) for t in (np.int16, np.int32, np.int64) if most <= np.iinfo(t).max)
    others = [c for c in vectors.columns if c != "vector"]
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.select(F.struct(*others).alias("row"), whole.alias("vector"))
    schema = (
        StructType()
        .add("block", LongType())
        .add("rows", ArrayType(rows.schema["row"].dataType))
        .add("vectors", BinaryType())
    )
    table = tables.keep(rows.mapInArrow(_pack(width, number), schema), "vectors")
    return table, Layout(width, number)


def with_state(blocks: DataFrame, state: DataFrame | None) -> DataFrame:
    """The blocks beside what the last round wrote about them, but for its sums.  Both
    tables lie in the same buckets, so neither moves."""
    return blocks if state is None else blocks.join(state.drop("sums"), "block")


def _pack(width: int, number: np.dtype) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                lengths = part["vector"].value_lengths().to_numpy()
                matrix = np.zeros((len(part), width), number)
                matrix[np.arange(width) < lengths[:, None]] = part["vector"].flatten().to_numpy()
                rows = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part["row"])
                columns = [pa.array([block]), rows, pa.array([matrix.tobytes()])]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "rows", "vectors"])
                block += 1

    return pack


def measure(vectors: DataFrame, scale: int) -> tuple[int, int, float]:
    """Rows, the longest vector, and the largest component after scaling, of column
    ``vector``.  Raises an error if squared distances might not fit 64 bits."""
    largest = F.array_max(F.transform("vector", lambda x: F.abs(F.floor(x.cast("double") * scale).cast("double"))))
    rows, width, most = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(largest)).first()
    width, most = width or 0, most or 0.0
    if width * (2 * most) ** 2 >= 2**63:
        raise ValueError(f"vectors with components of {most / scale} are too long for 64-bit distances")
    return rows, width, most


def squared_distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two matrices of whole numbers."""
    gaps = rows - others
    return np.einsum("ij,ij->i", gaps, gaps)


def group_sums(rows: np.ndarray, groups: np.ndarray, first: int = 0) -> list[dict]:
    """A block's entry for ``SUMS``; group 0 gets the number ``first``."""
    order = np.argsort(groups, kind="stable")
    found, starts, counts = np.unique(groups[order], return_index=True, return_counts=True)
    totals = np.add.reduceat(rows[order], starts, axis=0) if len(rows) else []
    return [
        {"grp": int(g) + first, "rows": int(n), "total": t.tolist()}
        for g, n, t in zip(found, counts, totals, strict=True)
    ]


def means(state: DataFrame, old: np.ndarray) -> np.ndarray:
    """The groups' new centres: sum over count of each component, rounded down.
    ``old`` has a row for each group; empty groups keep theirs."""
    part = state.select(F.inline("sums")).select("grp", "rows", F.posexplode("total").alias("at", "total"))
    new = old.copy()
    # At most one row for each component of each group.
    for r in part.groupBy("grp", "at").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total")).collect():
        new[r["grp"], r["at"]] = r["total"] // r["rows"]
    return new
