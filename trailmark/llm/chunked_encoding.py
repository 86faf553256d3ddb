"""BPE encoding that reuses the chunks documents share.

A rolling hash over a text's bytes chooses where to cut it, so equal passages
are cut alike wherever they stand.  A task encodes a chunk once and keeps its
ids for later documents.  A cut can fall inside a word: the text between the
last white space before the cut and the first one after it is then encoded
again as a whole and replaces what stood there, which makes the ids equal to
those of the uncut text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trailmark.llm.encoding import WordEncoder, word_encoder

#: Bytes that the rolling hash sees at once.
WINDOW = 16
#: One position in this many is a cut, on average.
CHUNK_BYTES = 1024
#: Bytes of text whose ids a task keeps for reuse.
KEPT_BYTES = 16 << 20

ASCII_SPACE = b" \t\n\r\x0b\x0c"
MULTIPLIERS = np.array([pow(0x9E3779B1, k, 1 << 32) for k in range(WINDOW)], dtype=np.uint32)


def cut_points(data: bytes) -> list[int]:
    """Content-defined cuts, between whole UTF-8 characters.

    The hash of the ``WINDOW`` bytes before a position decides alone, so equal
    passages get equal cuts except near their ends.
    """
    if len(data) <= CHUNK_BYTES:
        return []
    codes = np.frombuffer(data, dtype=np.uint8)
    # The window's hash by doubling: spans of 1, 2, 4, 8, then 16 bytes.
    rolled, span = codes.astype(np.uint32) + np.uint32(1), 1
    while span < WINDOW:
        rolled = rolled[:-span] * MULTIPLIERS[span] + rolled[span:]
        span *= 2
    chosen = (rolled * np.uint32(0x85EBCA6B)) >> np.uint32(16) < np.uint32(65536 // CHUNK_BYTES)
    at = np.flatnonzero(chosen[:-1]) + WINDOW
    return at[(codes[at] & 0xC0) != 0x80].tolist()


def _ends(chunk: bytes) -> tuple[int, int]:
    """Where the chunk's first white space stands, and where its last one ends."""
    spaces = [(chunk.find(c), chunk.rfind(c)) for c in (ASCII_SPACE[i : i + 1] for i in range(6))]
    found = [pair for pair in spaces if pair[0] >= 0]
    if not found:
        return -1, -1
    return min(first for first, _ in found), max(last for _, last in found) + 1


class ChunkEncoder:
    """Encodes whole texts, remembering the chunks it has seen."""

    def __init__(self, encoder: WordEncoder):
        self.encoder = encoder
        self.kept: dict[bytes, tuple[bytes, np.ndarray, bytes] | None] = {}
        self.size = 0

    def _words(self, data: bytes) -> np.ndarray:
        return self.encoder.encode(data.decode())

    def _chunk(self, chunk: bytes) -> tuple[bytes, np.ndarray, bytes] | None:
        """The piece of a word the chunk begins with, the ids of what stands
        between white space, and the piece it ends with; None without any."""
        if chunk in self.kept:
            return self.kept[chunk]
        first, last = _ends(chunk)
        parts = None
        if first >= 0:
            parts = chunk[:first], self._words(chunk[first:last]), chunk[last:]
        if self.size > KEPT_BYTES:
            self.kept, self.size = {}, 0
        self.kept[chunk] = parts
        self.size += len(chunk)
        return parts

    def encode(self, text: str) -> np.ndarray:
        data = text.encode()
        cuts = cut_points(data)
        if not cuts:
            return self._words(data)
        ids, joined = [], b""
        for begin, end in zip([0, *cuts], [*cuts, len(data)], strict=True):
            parts = self._chunk(chunk := data[begin:end])
            if parts is None:  # no white space yet: the word goes on
                joined += chunk
                continue
            head, inner, tail = parts
            if joined or head:
                ids.append(self._words(joined + head))
            ids.append(inner)
            joined = tail
        return np.concatenate([*ids, self._words(joined)])


def encode_and_decode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: ``doc_id``, ``ids`` and ``decoded``, the text those ids give.

    A null text counts as empty, giving no ids and an empty text; repeated rows
    and null ``doc_id`` are kept; other columns are ignored.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _encode(vocabulary), "doc_id long, ids array<int>, decoded string"
    )


def _encode(vocabulary: str) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        chunks = ChunkEncoder(encoder)
        for batch in batches:
            # Small slices bound the memory of ids and decoded texts.
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [chunks.encode(text or "") for text in part["text"].to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.concatenate(ids).astype(np.int32)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part["doc_id"],
                        "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                        "decoded": [encoder.decode(x.tolist()) for x in ids],
                    }
                )

    return encode
