"""Short codes for vectors: each part of a vector is replaced by the number of the
nearest entry in that part's codebook.

The nearest entry is found by walking from list to list.  Every entry has a list of the
others by distance.  A part starts at the entry it had in the last round and goes
through that entry's list; on meeting a better entry it jumps to the new one's list,
leaving out the entries it has marked as visited.  It stops at an entry that is further
from its present one than twice its own distance, since no later one can be better.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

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

#: An entry's number takes two hexadecimal digits.
MOST_ENTRIES = 256


class Codebook:
    """The entries for one part of the vectors, and each one's list of the others."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = entries[:, None] - entries[None]
        self.distances = (gaps * gaps).sum(axis=2)
        self.lists = np.argsort(self.distances, axis=1, kind="stable")

    def nearest(self, parts: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part and its squared distance; ties go to the
        smaller number.  ``start`` holds an entry for each part to begin with."""
        here, count = start.astype(np.int64), len(self.entries)
        best = squared_distances(parts, self.entries[here])
        visited = np.zeros((len(parts), count), bool)
        visited[np.arange(len(parts)), here] = True
        place = np.zeros(len(parts), np.int64)  # in the list of the present entry
        active = np.arange(len(parts))
        while len(active):
            other = self.lists[here[active], place[active]]
            # Squares of the distances, hence 4; an entry at just that distance can tie.
            near = self.distances[here[active], other] <= 4 * best[active]
            active, other = active[near], other[near]
            place[active] += 1
            new = ~visited[active, other]
            at, other = active[new], other[new]
            visited[at, other] = True
            found = squared_distances(parts[at], self.entries[other])
            better = (found < best[at]) | ((found == best[at]) & (other < here[at]))
            at, other, found = at[better], other[better], found[better]
            here[at], best[at], place[at] = other, found, 0
            active = active[place[active] < count]
        return here, best


def compress_vectors(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, np.ndarray]:
    """Codes for ``floor(scale * x)`` of the components x of ``vector``: every row with
    its ``code`` (an entry's number for each part, in two hexadecimal digits) and
    ``error`` (the squared distance to the vector that the code stands for) in place
    of the vector, and the codebooks as an array of part, entry and component.

    Codebooks start as the parts of the rows with the smallest ``id``; each round
    replaces an entry by the mean of its parts, rounded down, and leaves unused ones.
    Null vectors and those with null, infinite or NaN components are left out.
    Vectors shorter than the longest one, or than the next multiple of ``parts``, end
    in zeros.  Repeated rows count each time; with fewer rows than entries there are
    fewer entries.  Other columns are kept, except that ``code`` and ``error`` are
    replaced.
    """
    if not 0 < entries <= MOST_ENTRIES:
        raise ValueError(f"a codebook has 1 to {MOST_ENTRIES} entries")
    vectors = vectors.where(all_finite("vector")).drop("code", "error")
    count, longest, most = measure(vectors, scale)
    width = max(1, -(-longest // parts)) * parts
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    chosen = vectors.select("id", whole.alias("v")).orderBy("id", "v").limit(entries).collect()
    books = np.zeros((parts, len(chosen), width // parts), np.int64)
    for entry, r in enumerate(chosen):
        books[:, entry] = np.pad(np.array(r["v"], np.int64), (0, width - len(r["v"]))).reshape(parts, -1)

    with BlockTables(vectors.sparkSession, count // (BLOCK_ROWS * BUCKET_BLOCKS) + 1) as tables:
        blocks, layout = pack_vectors(vectors, scale, tables, width, most)
        state = None
        for _ in range(rounds if count else 0):
            rows = with_state(blocks, state).mapInArrow(_assign(layout, books), f"block long, codes binary, {SUMS}")
            state = tables.keep(rows, "codes")
            books = means(state, books.reshape(-1, books.shape[2])).reshape(books.shape)
            if len(tables.paths) > 2:
                tables.drop(1)
        schema = StructType([f for f in vectors.schema.fields if f.name != "vector"])
        schema = schema.add("code", StringType()).add("error", LongType())
        return materialize(with_state(blocks, state).mapInArrow(_codes(layout, books), schema), "codes"), books


def _walks(layout: Layout, books: np.ndarray) -> Callable:
    """For every block: its place in the batch, and each part's vectors, entries and
    squared distances."""
    codebooks = [Codebook(entries) for entries in books]

    def walks(batch: pa.RecordBatch) -> Iterator[tuple[int, list[tuple]]]:
        for i in range(batch.num_rows):
            rows = layout.matrix(batch["vectors"][i])
            codes = np.zeros((len(books), len(rows)), np.uint8)
            if "codes" in batch.schema.names:
                codes = np.frombuffer(batch["codes"][i].as_buffer(), np.uint8).reshape(codes.shape)
            parts = np.split(rows, len(books), axis=1)
            yield i, [(p, *b.nearest(p, c)) for p, b, c in zip(parts, codebooks, codes, strict=True)]

    return walks


def _assign(layout: Layout, books: np.ndarray) -> Callable:
    walks = _walks(layout, books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, found in walks(batch):
                codes = np.stack([entry for _, entry, _ in found]).astype(np.uint8)
                sums = [
                    group
                    for at, (part, entry, _) in enumerate(found)
                    for group in group_sums(part, entry, first=at * books.shape[1])
                ]
                columns = [batch["block"].slice(i, 1), pa.array([codes.tobytes()]), pa.array([sums], SUMS_TYPE)]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "codes", "sums"])

    return assign


def _codes(layout: Layout, books: np.ndarray) -> Callable:
    walks = _walks(layout, books)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, found in walks(batch):
                codes = np.stack([entry for _, entry, _ in found], axis=1).astype(np.uint8)
                rows = batch["rows"][i].values
                columns = {f.name: rows.field(f.name) for f in rows.type}
                columns["code"] = pa.array([row.tobytes().hex() for row in codes], pa.string())
                columns["error"] = pa.array(sum(error for _, _, error in found))
                yield pa.RecordBatch.from_pydict(columns)

    return write
