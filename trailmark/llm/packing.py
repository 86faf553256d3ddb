"""Packing documents into training sequences of a fixed length.

Each task packs its own documents online: a piece goes to the open sequence
that it fills best.  A task keeps at most ``open_sequences`` open and closes
the fullest when there are more, so its memory does not depend on the input.

What tasks leave in poorly filled sequences is packed once more, by few tasks that see
only lengths.  So the number of sequences hardly depends on how the input is divided.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.encoding import IDS, byte_encoder
from trailmark.workspace import Scratch, materialize

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)
PIECES_DDL = (
    "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
)

MOVES = pa.schema(
    [(name, pa.int64()) for name in ("sequence_id", "offset", "new_sequence", "new_offset")]
)
MOVES_DDL = "sequence_id long, offset long, new_sequence long, new_offset long"

#: Documents whose ids are in memory at a time.
SLICE = 2048

#: Pieces that one task packs the second time.
PIECES_A_TASK = 1 << 20


class BestFit:
    """Online best fit over a bounded number of open sequences.

    Bit ``f`` of ``levels`` says whether an open sequence has ``f`` free
    places, so the best fit for ``n`` ids is the lowest set bit from ``n`` on.
    """

    def __init__(self, capacity: int, open_sequences: int):
        self.capacity, self.most = capacity, open_sequences
        self.levels, self.open, self.count, self.next = 0, {}, 0, 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of this length, and its offset there."""
        fitting = self.levels >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.next
            self.next += 1
        if free > length:
            self._put(free - length, sequence)
        return sequence, self.capacity - free

    def place_all(self, lengths: list[int]) -> list[tuple[int, int]]:
        """Places for pieces that come together: long ones first, short ones fill the gaps."""
        places = [(0, 0)] * len(lengths)
        for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
            places[i] = self.place(lengths[i])
        return places

    def _take(self, free: int) -> int:
        sequences = self.open[free]
        sequence = sequences.pop()
        self.count -= 1
        if not sequences:
            del self.open[free]
            self.levels ^= 1 << free
        return sequence

    def _put(self, free: int, sequence: int) -> None:
        if self.count == self.most:  # close the fullest
            self._take((self.levels & -self.levels).bit_length() - 1)
        self.open.setdefault(free, []).append(sequence)
        self.levels |= 1 << free
        self.count += 1


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    end_id: int = 0,
    capacity: int = 2048,
    open_sequences: int = 4096,
) -> DataFrame:
    """Encode every whole ``text``, close it with ``end_id`` and place it.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (its
    document's ids before it), ``length``, ``ids`` (little-endian unsigned
    32-bit integers), ``sequence_id`` and ``offset`` there.  Only documents over
    ``capacity`` are cut; their first piece takes what full pieces leave.  A
    null text counts as empty and gives a piece of one id; repeated rows and a
    null ``doc_id`` are kept; other columns are ignored.
    """
    packed = documents.select("doc_id", "text").mapInArrow(
        _pack(vocabulary, end_id, capacity, open_sequences), PIECES_DDL
    )
    return _fill_up(materialize(packed, "pieces"), capacity, open_sequences)


def _fill_up(pieces: DataFrame, capacity: int, open_sequences: int) -> DataFrame:
    """Packs the pieces of sequences that are less than 15/16 full once more."""
    with Scratch(pieces.sparkSession) as scratch:
        held = pieces.groupBy("sequence_id").agg(F.sum("length").alias("held"))
        loose = held.where(F.col("held") * 16 < capacity * 15).select("sequence_id")
        again = scratch.table(
            pieces.select("sequence_id", "offset", "length").join(loose, "sequence_id"), "loose"
        )
        tasks = again.count() // PIECES_A_TASK + 1
        moves = again.repartition(tasks, "sequence_id").mapInArrow(_repack(capacity, open_sequences), MOVES_DDL)
        moves = materialize(moves, "moves")
    # A piece is known by its place.  Spark broadcasts the moves if they are few.
    return pieces.join(moves, ["sequence_id", "offset"], "left").select(
        *(name for name in PIECES.names if name not in ("sequence_id", "offset")),
        F.coalesce("new_sequence", "sequence_id").alias("sequence_id"),
        F.coalesce("new_offset", "offset").alias("offset"),
    )


def _repack(capacity: int, open_sequences: int) -> Callable:
    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = BestFit(capacity, open_sequences)
        # Apart from the numbers of the first pass.
        sequences_from = (1 << 62) + (TaskContext.get().partitionId() << 40)
        for batch in batches:
            places = bins.place_all(batch["length"].to_pylist())
            sequences = pa.array([sequences_from + sequence for sequence, _ in places], pa.int64())
            offsets = pa.array([offset for _, offset in places], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["sequence_id"], batch["offset"], sequences, offsets], schema=MOVES
            )

    return repack


def _pack(vocabulary: str, end_id: int, capacity: int, open_sequences: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(vocabulary)
        end = np.array([end_id], dtype=IDS).tobytes()
        bins = BestFit(capacity, open_sequences)
        sequences_from = TaskContext.get().partitionId() << 40

        def placed(documents: pa.RecordBatch) -> pa.RecordBatch:
            # All ids lie in one buffer, which becomes the column as it is.  Copies for each
            # piece would take far more memory, and a worker keeps what it once took.
            ids, rows = bytearray(), []
            for doc_id, text in zip(documents["doc_id"].to_pylist(), documents["text"], strict=True):
                before = len(ids)
                ids += encoder.encode(text.as_py() or "").data
                ids += end
                count = (len(ids) - before) // IDS.itemsize
                cuts = [0, *range(count % capacity or capacity, count + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append((doc_id, piece, a, b - a))
            lengths = [length for *_, length in rows]
            ends = pa.array(np.cumsum([0, *lengths]) * IDS.itemsize, pa.int32())
            column = pa.Array.from_buffers(pa.binary(), len(rows), [None, ends.buffers()[1], pa.py_buffer(ids)])
            places = bins.place_all(lengths)
            known = [pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), PIECES, strict=False)]
            sequences = pa.array([sequences_from + sequence for sequence, _ in places], pa.int64())
            offsets = pa.array([offset for _, offset in places], pa.int64())
            return pa.RecordBatch.from_arrays([*known, column, sequences, offsets], schema=PIECES)

        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                yield placed(batch.slice(at, SLICE))

    return pack
