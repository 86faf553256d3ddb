"""Exact k-means clustering that remembers each vector's two nearest centroids.

With them go an upper bound on the distance to the nearest and a lower one on that to
all others.  Only if the centroids' moves make the bounds overlap is a vector compared
again: first with the two it remembers, then with the neighbours of the closer one, by
growing distance, while the ball that can hold a better centroid still reaches them.
Each better find shrinks that ball.  All comparisons are of whole numbers, so the
result is that of comparing every vector with every centroid.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.block_tables import BlockTables
from trailmark.llm.vector_blocks import (
    BLOCK_ROWS,
    BUCKET_BLOCKS,
    Layout,
    SUMS,
    SUMS_TYPE,
    all_finite,
    group_sums,
    means,
    measure,
    pack_vectors,
    squared_distances,
    with_state,
)
from trailmark.workspace import materialize

#: Bounds must differ by more than this share of the largest distance to settle a
#: comparison, since they are rounded; whole numbers settle the rest.
ROUNDING = 1e-9


@dataclass
class Remembered:
    """The two nearest centroids of each vector, and the bounds."""

    nearest: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def nothing(cls, rows: int) -> Remembered:
        zeros = np.zeros(rows, np.int64)
        return cls(zeros, zeros.copy(), np.full(rows, np.inf), np.zeros(rows))


class Neighbours:
    """The centroids of one round, each one's neighbours by distance, and how far
    it moved since the round before."""

    def __init__(self, centroids: np.ndarray, before: np.ndarray | None = None):
        self.centroids = centroids
        gaps = centroids[:, None] - centroids[None]
        self.distances = np.sqrt((gaps * gaps).sum(axis=2).astype(np.float64))
        self.order = np.argsort(self.distances, axis=1, kind="stable")
        apart = self.distances + np.where(np.eye(len(centroids)), np.inf, 0)
        self.half = apart.min(axis=1, initial=np.inf) / 2
        moved = np.zeros(len(centroids)) if before is None else np.sqrt(squared_distances(centroids, before))
        self.moved = moved
        others = np.where(np.eye(len(centroids)), 0, moved[None])
        self.others_moved = others.max(axis=1, initial=0)

    def assign(self, rows: np.ndarray, known: Remembered) -> None:
        """Brings ``known`` up to date with this round's centroids."""
        known.upper += self.moved[known.nearest]
        known.lower -= self.others_moved[known.nearest]
        slack = ROUNDING * (1 + self.distances.max())

        def unsettled(at: np.ndarray) -> np.ndarray:
            safe = np.maximum(known.lower[at], self.half[known.nearest[at]])
            return at[~(known.upper[at] * (1 + ROUNDING) + slack < safe)]

        at = unsettled(np.arange(len(rows)))
        first = known.nearest[at]
        known.upper[at] = np.sqrt(squared_distances(rows[at], self.centroids[first]))
        at = unsettled(at)
        if not len(at):
            return
        x, first, second = rows[at], known.nearest[at], known.second[at]
        if len(self.centroids) > 1:  # nothing is remembered in the first round
            second = np.where(first == second, (first + 1) % len(self.centroids), second)
        near, far = squared_distances(x, self.centroids[first]), squared_distances(x, self.centroids[second])
        swap = (far < near) | ((far == near) & (second < first))
        first, second = np.where(swap, second, first), np.where(swap, first, second)
        near, far = np.where(swap, far, near), np.where(swap, near, far)
        start, beside, reach = first.copy(), second.copy(), np.sqrt(near)

        active = np.arange(len(at))
        for step in range(len(self.centroids)):
            other = self.order[start[active], step]
            # Whatever is nearer than the second nearest lies in this ball.
            ball = (reach[active] + np.sqrt(far[active])) * (1 + ROUNDING) + slack
            within = self.distances[start[active], other] <= ball
            active, other = active[within], other[within]
            if not len(active):
                break
            new = (other != start[active]) & (other != beside[active])
            i, other = active[new], other[new]
            found = squared_distances(x[i], self.centroids[other])
            best = (found < near[i]) | ((found == near[i]) & (other < first[i]))
            better = best | (found < far[i]) | ((found == far[i]) & (other < second[i]))
            second[i] = np.where(best, first[i], np.where(better, other, second[i]))
            far[i] = np.where(best, near[i], np.where(better, found, far[i]))
            first[i] = np.where(best, other, first[i])
            near[i] = np.where(best, found, near[i])
        known.nearest[at], known.second[at] = first, second
        known.upper[at] = np.sqrt(near)
        known.lower[at] = np.sqrt(far) if len(self.centroids) > 1 else np.inf


def cluster_vectors(
    vectors: DataFrame, clusters: int, rounds: int = 10, scale: int = 1024, width: int | None = None, seed: int = 0
) -> tuple[DataFrame, np.ndarray]:
    """Clusters ``floor(scale * x)`` of the components x of ``vector`` by squared
    distance: every row's ``id``, ``cluster`` and ``distance``, and the centroids.

    The first centroids are the vectors with the smallest SHA-256 of ``seed:id``.
    Ties between centroids go to the smaller number; centroids are rounded down and
    stay where they are while they have no vectors.  Null vectors and those with
    null, infinite or NaN components are left out, as are vectors of another length
    than ``width``, if it is given; otherwise shorter ones end in zeros.  Repeated
    rows count each time; with fewer rows than clusters there are fewer clusters.
    Other columns are ignored.
    """
    usable = all_finite("vector") if width is None else all_finite("vector") & (F.size("vector") == width)
    vectors = vectors.select("id", "vector").where(usable)
    count, longest, most = measure(vectors, scale)
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = vectors.orderBy(hashed, "id", whole).limit(clusters).select(whole.alias("v")).collect()
    centroids = np.zeros((len(chosen), longest), np.int64)
    for row, r in zip(centroids, chosen, strict=True):
        row[: len(r["v"])] = r["v"]

    with BlockTables(vectors.sparkSession, count // (BLOCK_ROWS * BUCKET_BLOCKS) + 1) as tables:
        blocks, layout = pack_vectors(vectors, scale, tables, longest, most)
        state, before = None, None
        for _ in range(rounds if count else 0):
            assigned = with_state(blocks, state).mapInArrow(_assign(layout, Neighbours(centroids, before)), STATE)
            state = tables.keep(assigned, "assigned")
            before, centroids = centroids, means(state, centroids)
            if len(tables.paths) > 2:
                tables.drop(1)
        found = with_state(blocks, state).mapInArrow(
            _distances(layout, Neighbours(centroids, before)), "id long, cluster int, distance long"
        )
        return materialize(found, "clusters"), centroids


STATE = "block long, nearest binary, second binary, upper binary, lower binary, " + SUMS
KINDS = {"nearest": np.int32, "second": np.int32, "upper": np.float64, "lower": np.float64}


def _remembered(batch: pa.RecordBatch, i: int, rows: int) -> Remembered:
    if "nearest" not in batch.schema.names:
        return Remembered.nothing(rows)
    kept = {name: np.frombuffer(batch[name][i].as_buffer(), kind) for name, kind in KINDS.items()}
    return Remembered(**{name: x.astype(np.promote_types(x.dtype, np.int64)) for name, x in kept.items()})


def _assign(layout: Layout, neighbours: Neighbours) -> Callable:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = layout.matrix(batch["vectors"][i])
                known = _remembered(batch, i, len(rows))
                neighbours.assign(rows, known)
                kept = {name: [getattr(known, name).astype(kind).tobytes()] for name, kind in KINDS.items()}
                sums = pa.array([group_sums(rows, known.nearest)], SUMS_TYPE)
                yield pa.RecordBatch.from_pydict({"block": batch["block"].slice(i, 1), **kept, "sums": sums})

    return assign


def _distances(layout: Layout, neighbours: Neighbours) -> Callable:
    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = layout.matrix(batch["vectors"][i])
                known = _remembered(batch, i, len(rows))
                neighbours.assign(rows, known)
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": batch["rows"][i].values.field("id"),
                        "cluster": known.nearest.astype(np.int32),
                        "distance": squared_distances(rows, neighbours.centroids[known.nearest]),
                    }
                )

    return distances
