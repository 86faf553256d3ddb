"""Token files: the ids of whole documents in compressed byte planes.

The table holds one row per chunk of consecutive documents.  A chunk's ids are
cut into blocks of ``BLOCK_IDS``; each block is transposed into four byte
planes (all lowest bytes, then all second bytes, ...), and every plane is
compressed on its own with zstandard.  ``plane_ends`` is the chunk's index: the
end of each plane in ``payload``, so that one block can be read alone.  Chunks
are rows of a Parquet table because Spark can write, commit and retry those on
any store, which it cannot do for bare binary files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmark.llm.encoding import IDS, word_encoder

BLOCK_IDS = 16384
CHUNK_IDS = 1 << 20
PLANES = IDS.itemsize

CHUNKS = pa.schema(
    [
        ("file", pa.int64()),
        ("chunk", pa.int64()),
        ("first", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("plane_ends", pa.list_(pa.int64())),
        ("payload", pa.binary()),
    ]
)
CHUNKS_DDL = (
    "file long, chunk long, first long, doc_ids array<long>, lengths array<long>,"
    " plane_ends array<long>, payload binary"
)


def pack_planes(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """Compressed byte planes of ``ids``, and where each plane ends."""
    press, planes, ends, size = zstandard.ZstdCompressor(level=1), [], [], 0
    for at in range(0, len(ids), BLOCK_IDS):
        block = np.ascontiguousarray(ids[at : at + BLOCK_IDS], dtype=IDS)
        for plane in np.ascontiguousarray(block.view(np.uint8).reshape(-1, PLANES).T):
            planes.append(press.compress(plane.tobytes()))
            size += len(planes[-1])
            ends.append(size)
    return b"".join(planes), ends


def unpack_planes(payload: bytes, ends: list[int]) -> np.ndarray:
    """The ids that ``pack_planes`` was given."""
    expand, blocks, begin = zstandard.ZstdDecompressor(), [np.empty(0, dtype=IDS)], 0
    for at in range(0, len(ends), PLANES):
        planes = []
        for end in ends[at : at + PLANES]:
            planes.append(np.frombuffer(expand.decompress(payload[begin:end]), dtype=np.uint8))
            begin = end
        blocks.append(np.ascontiguousarray(np.stack(planes, axis=1)).view(IDS).ravel())
    return np.concatenate(blocks)


def write_token_files(documents: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode every whole ``text`` and write the ids in ascending ``doc_id`` order.

    ``end_id`` closes each document.  A null text counts as empty; a null
    ``doc_id`` sorts first; repeated rows are all written.  An empty table
    gives an empty set of files.  Other columns are ignored.  ``path`` must not
    exist yet.
    """
    order = ["doc_id", F.xxhash64("text")]
    (
        documents.select("doc_id", "text")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_chunk_writer(vocabulary, end_id), CHUNKS_DDL)
        .write.option("compression", "none")
        .parquet(path)
    )


def _chunk_writer(vocabulary: str, end_id: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        end = np.array([end_id], dtype=IDS)
        file = TaskContext.get().partitionId()
        chunk = first = held = 0
        doc_ids: list = []
        lengths: list[int] = []
        parts: list[np.ndarray] = []

        def row() -> pa.RecordBatch:
            payload, ends = pack_planes(np.concatenate(parts))
            values = [file, chunk, first, doc_ids, lengths, ends, payload]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], type=f.type) for v, f in zip(values, CHUNKS, strict=True)],
                schema=CHUNKS,
            )

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder.encode(text.as_py() or "")
                doc_ids.append(doc_id.as_py())
                lengths.append(len(ids) + 1)
                parts += [ids, end]
                held += len(ids) + 1
                if held >= CHUNK_IDS:
                    yield row()
                    chunk, first, held = chunk + 1, first + held, 0
                    doc_ids, lengths, parts = [], [], []
        if doc_ids:
            yield row()

    return write


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids of all documents
    before it), ``ids`` as little-endian unsigned 32-bit integers."""
    chunks = spark.read.schema(CHUNKS_DDL).parquet(path)
    # One row per file, so this window over all of them stays small.
    files = chunks.groupBy("file").agg(
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")
    )
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (
        chunks.mapInArrow(_read_chunks, "file long, doc_id long, first long, ids binary")
        .join(F.broadcast(files), "file")  # a few bytes for each file written
        .select("doc_id", (F.col("before") + F.col("first")).alias("start"), "ids")
    )


def _read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch[name][i].as_py() for name in batch.schema.names}
            ids = unpack_planes(row["payload"], row["plane_ends"])
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            yield pa.RecordBatch.from_pydict(
                {
                    "file": pa.array([row["file"]] * len(ends), pa.int64()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "first": pa.array(starts + row["first"], pa.int64()),
                    "ids": pa.array(
                        [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()
                    ),
                }
            )
