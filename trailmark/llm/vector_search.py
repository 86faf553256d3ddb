"""Exact top-k search by inner product, pruned a block of vectors at a time.

Vectors are put in an order that brings similar ones together and cut into
blocks.  Each dimension is a term: a block's index keeps the largest and the
smallest value of every term, whose products with a query add up to a bound on
every score in the block.  A query skips the blocks whose bound is below its k-th
best score.

The index lies in a limited number of parts, and each part meets all queries in one
task.  So the queries are copied once for each part, however many blocks there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmark.workspace import materialize

BLOCK_ROWS = 128
SEGMENT_ROWS = 4096
QUERY_ROWS = 1024
#: Parts of a large index; more only if one would hold more than ``PART_BYTES``.
PARTS = 64
PART_BYTES = 64 << 20
#: Vectors sampled to order the others by; their scores also give every query
#: a first lower limit for its k-th best.
PIVOTS = 256


def quantized(vector: str, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component as an array of longs; null for a
    vector that is null or holds a null, infinite or NaN component."""
    whole = F.transform(vector, lambda x: F.floor(scale * x.cast("double")))
    usable = F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))
    )
    return F.when(usable, whole)


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of every query: ``query_id``, ``rank`` (from 1),
    ``vec_id``, ``score``.

    Both tables hold ``id`` and ``vector``, an array of longs; rows where either
    is null take no part.  A query is not compared with rows of its own id.
    Ties go to the smaller id.  A vector shorter than another counts as ending
    in zeros.  Of repeated query ids one is used.  Other columns are ignored.
    Vectors so long that a score might not fit 64 bits raise an error.
    """
    usable = "id is not null and vector is not null"
    vectors = vectors.select("id", "vector").where(usable)
    queries = queries.select("id", "vector").where(usable).dropDuplicates(["id"])
    # One less than the size of a negative component, which always fits.
    largest = F.max(F.greatest(F.array_max("vector"), -1 - F.array_min("vector")))
    width, most, rows = vectors.agg(F.max(F.size("vector")), largest, F.count("*")).first()
    asked, most_asked = queries.agg(F.max(F.size("vector")), largest).first()
    width = max(1, width or 0, asked or 0)
    if width * ((most or 0) + 1) * ((most_asked or 0) + 1) >= 2**63:
        raise ValueError("the vectors' inner products might not fit 64 bits")
    size = max(most or 0, most_asked or 0)
    number = next(np.dtype(t) for t in (np.int16, np.int32, np.int64) if size <= np.iinfo(t).max)
    pivots = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    pivot_ids = np.array([p.id for p in pivots], dtype=np.int64)
    pivot_rows = _matrix(pa.array([p.vector for p in pivots], pa.list_(pa.int64())), width, number)

    parts = max(PARTS, -(-rows * width * number.itemsize // PART_BYTES))
    parts = max(1, min(parts, -(-rows // SEGMENT_ROWS)))
    index = materialize(
        vectors.mapInArrow(_nearest_pivot(pivot_rows), "id long, vector binary, near int")
        .repartitionByRange(parts, "near", "id")
        .sortWithinPartitions("near", "id")
        .mapInArrow(_packed(SEGMENT_ROWS), "ids binary, rows binary")
        .withColumn("part", F.spark_partition_id()),
        "vector-index",
    )
    last = index.agg(F.max("part")).first()[0] or 0
    # Each packed row of queries goes to every part of the index once.
    asked_rows = (
        queries.mapInArrow(_nearest_pivot(pivot_rows), "id long, vector binary, near int")
        .mapInArrow(_packed(QUERY_ROWS), "ids binary, rows binary")
        .withColumnsRenamed({"ids": "query_ids", "rows": "query_rows"})
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(last))))
    )
    # Spark's estimate leaves out the copies, so it would broadcast them from the driver.
    # In a merge join the rows of the left side each meet a whole part in turn.
    found = asked_rows.hint("merge").join(index.hint("merge"), "part").mapInArrow(
        _search(pivot_ids, pivot_rows, k), "query_id long, vec_id long, score long"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _matrix(vectors: pa.ListArray, width: int, number: np.dtype) -> np.ndarray:
    rows = np.zeros((len(vectors), width), number)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def _exact(*matrices: np.ndarray) -> type:
    """The fastest number type that holds all inner products exactly."""
    most = [max(int(m.max(initial=0)), -int(m.min(initial=0))) for m in matrices]
    bound = most[0] * most[1] * matrices[0].shape[-1]
    return np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64


def _nearest_pivot(pivots: np.ndarray) -> Callable:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = pivots.astype(np.float64)
        half = (centres**2).sum(axis=1) / 2
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch["vector"], pivots.shape[1], pivots.dtype)
            near = (rows @ centres.T - half).argmax(axis=1).astype(np.int32)
            packed = pa.array([row.tobytes() for row in rows], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], packed, pa.array(near)], names=["id", "vector", "near"]
            )

    return assign


def _packed(most: int) -> Callable:
    """Packs up to ``most`` consecutive rows into one: ids and matrix as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        rows: list[bytes] = []

        def row() -> pa.RecordBatch:
            values = np.array(ids, dtype=np.int64).tobytes(), b"".join(rows)
            return pa.RecordBatch.from_arrays(
                [pa.array([v], pa.binary()) for v in values], names=["ids", "rows"]
            )

        for batch in batches:
            for i, vector in zip(
                batch["id"].to_pylist(), batch["vector"].to_pylist(), strict=True
            ):
                ids.append(i)
                rows.append(vector)
                if len(ids) == most:
                    yield row()
                    ids, rows = [], []
        if ids:
            yield row()

    return pack


def _search(pivot_ids: np.ndarray, pivots: np.ndarray, k: int) -> Callable:
    def matrix(rows: pa.Scalar) -> np.ndarray:
        return np.frombuffer(rows.as_buffer(), pivots.dtype).reshape(-1, pivots.shape[1])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, best = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                # The same queries mostly come with one segment after another.
                if asked != (ids := batch["query_ids"][i].as_py()):
                    if best:
                        yield best.found()
                    asked = ids
                    best = Best(np.frombuffer(ids, np.int64), matrix(batch["query_rows"][i]), k)
                    best.limit_by(pivot_ids, pivots)
                best.search(np.frombuffer(batch["ids"][i].as_buffer(), np.int64), matrix(batch["rows"][i]))
        if best:
            yield best.found()

    return search


NONE = -np.iinfo(np.int64).max


class Best:
    """The ``k`` best of each query among the segments searched so far."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.scores = np.full((len(queries), k), NONE)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        #: A score that the k-th best of all rows reaches in any case.
        self.known = np.full(len(queries), NONE)

    def limit_by(self, ids: np.ndarray, rows: np.ndarray) -> None:
        """Takes each query's k-th best score among some of the rows as known."""
        kind = _exact(self.queries, rows)
        scores = (self.queries.astype(kind) @ rows.T.astype(kind)).astype(np.int64)
        scores[self.query_ids[:, None] == ids] = NONE
        if scores.shape[1] >= self.k:
            self.known = np.partition(scores, -self.k, axis=1)[:, -self.k]

    def search(self, ids: np.ndarray, rows: np.ndarray) -> None:
        """Looks at those blocks of a segment that can hold one of the best."""
        kind = _exact(self.queries, rows)
        asked, rows = self.queries.astype(kind), rows.astype(kind)
        starts = np.arange(0, len(ids), BLOCK_ROWS)
        most, least = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
        bounds = np.maximum(asked, 0) @ most.T + np.minimum(asked, 0) @ least.T
        for block in np.argsort(-bounds.max(axis=0)):
            near = np.flatnonzero(bounds[:, block] >= np.maximum(self.known, self.scores[:, -1]))
            if len(near):
                rest = slice(starts[block], starts[block] + BLOCK_ROWS)
                self._merge(near, ids[rest], (asked[near] @ rows[rest].T).astype(np.int64))

    def _merge(self, near: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores[ids == self.query_ids[near, None]] = NONE
        last, last_id = self.scores[near, -1:], self.ids[near, -1:]
        better = (scores > last) | ((scores == last) & (ids < last_id))
        changed = (better & (scores >= self.known[near, None])).any(axis=1)
        near, scores = near[changed], scores[changed]
        scores = np.concatenate([self.scores[near], scores], axis=1)
        found = np.concatenate([self.ids[near], np.broadcast_to(ids, (len(near), len(ids)))], axis=1)
        first = np.lexsort((found, -scores), axis=1)[:, : self.k]
        self.scores[near] = np.take_along_axis(scores, first, axis=1)
        self.ids[near] = np.take_along_axis(found, first, axis=1)

    def found(self) -> pa.RecordBatch:
        """Query id, vector id and score of what can be among the best of all rows."""
        at, place = np.nonzero((self.scores > NONE) & (self.scores >= self.known[:, None]))
        best = self.query_ids[at], self.ids[at, place], self.scores[at, place]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in best], names=["query_id", "vec_id", "score"])
