"""SentencePiece encoding through a table of distinct words.

Such a model puts a marker where white space stood.  Where no piece holds a marker
after another character, a text's segmentation is that of its marked words, one after
the other.  So a block of documents becomes a list of its distinct words and the
places where they stand; the words of all blocks meet in parts by their hash, where
each distinct word is segmented once; and its ids go back to the places.  Only words
and their ids move between tasks, never texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from trailmark.llm.block_tables import BlockTables
from trailmark.llm.encoding import IDS

MARKER = "▁"
#: Characters of text after which a block is closed.
BLOCK_CHARACTERS = 16 << 20
#: Characters of text for each part of the distinct words.
PART_CHARACTERS = 48 << 20
#: Documents that a task puts together at a time.
SLICE = 256

#: The space that begins the next marked word; further ones belong to that word.
NEXT_WORD = re.compile("(?<=[^ ]) ")
ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())])


@lru_cache(maxsize=2)
def processor(model: str) -> SentencePieceProcessor:
    """Loads a model; only such as can be segmented word by word."""
    loaded = SentencePieceProcessor(model_file=model)
    crossing = re.compile(f"[^{MARKER}]{MARKER}")
    if any(crossing.search(loaded.id_to_piece(i)) for i in range(loaded.get_piece_size())):
        raise ValueError(f"{model} has pieces that cross white space")
    if loaded.normalize(" Ａ  b ") != f"{MARKER * 2}Ａ{MARKER * 2}b{MARKER}":
        raise ValueError(f"{model} changes texts before it segments them")
    return loaded


def marked_words(text: str) -> list[str]:
    """The text's marked words, each without its first marker; spaces stand for
    the others.  An empty text has none."""
    if not text:
        return []
    text = text.replace(MARKER, " ")  # the model cannot tell them apart
    return NEXT_WORD.split(text) if text[0] == " " or "  " in text else text.split(" ")


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed byte planes, which are smaller than the numbers."""
    planes = np.ascontiguousarray(values.astype(IDS).view(np.uint8).reshape(-1, 4).T)
    return zstandard.compress(planes.tobytes())


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(IDS).ravel()


def runs(values: np.ndarray, ends: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen runs of ``values`` one after the other, and where each one ends.
    ``ends`` says where the runs end in ``values``."""
    lengths = np.diff(ends, prepend=0)[chosen]
    new_ends = np.cumsum(lengths)
    shift = ends[chosen] - new_ends
    return values[np.arange(new_ends[-1] if len(chosen) else 0) + np.repeat(shift, lengths)], new_ends


class _Numbers(dict):
    """Numbers words in the order they are met."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def encode_and_decode(documents: DataFrame, model: str) -> DataFrame:
    """Per document: ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers, with
    the begin and end ids) and ``decoded``, the text those ids give.

    ``ids`` equal those of the library's ``encode`` of the whole text.  A null text
    counts as empty, giving the begin and end ids and an empty text; repeated rows
    and null ``doc_id`` are kept; other columns are ignored.
    """
    spark = documents.sparkSession
    processor(model)  # an unfit model fails here, not in the tasks
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    characters = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = characters // PART_CHARACTERS + 1
    # With several buckets for each block, few tasks get more than one.
    tables = BlockTables(spark, 4 * characters // BLOCK_CHARACTERS + 1)
    blocks = tables.keep(
        documents.mapInArrow(
            _blocks(parts),
            "block long, doc_ids array<long>, ends array<int>, places binary, words array<binary>",
        ),
        "marked-words",
    )
    pieces = (
        blocks.select("block", F.posexplode("words").alias("part", "words"))
        .where(F.col("words").isNotNull())
        .groupBy("part")
        .applyInArrow(_segment(model), "block long, part int, ids binary, lengths binary")
    )
    return (
        blocks.select("block", "doc_ids", "ends", "places")
        .groupBy("block")
        .cogroup(pieces.groupBy("block"))
        .applyInArrow(_together(model), "doc_id long, ids binary, decoded string")
    )


def _blocks(parts: int) -> Callable:
    """Blocks of documents: ids, where each document's words end, the word at every
    place by its number in the block, and the distinct words by part."""

    def block(number: int, doc_ids: list, places: list[np.ndarray], numbers: _Numbers) -> pa.RecordBatch:
        part_of = np.fromiter((crc32(w.encode()) % parts for w in numbers), np.int64, len(numbers))
        order = np.argsort(part_of, kind="stable")
        new_numbers = np.empty(len(order), IDS)
        new_numbers[order] = np.arange(len(order), dtype=IDS)
        words: list[list[str]] = [[] for _ in range(parts)]
        for word, part in zip(numbers, part_of.tolist(), strict=True):
            words[part].append(word)
        return pa.RecordBatch.from_pydict(
            {
                "block": pa.array([number], pa.int64()),
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "ends": pa.array([np.cumsum([len(p) for p in places])], pa.list_(pa.int32())),
                "places": [_pack(new_numbers[np.concatenate(places)])],
                # No word holds the marker.
                "words": [[zstandard.compress(MARKER.join(w).encode()) if w else None for w in words]],
            }
        )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        doc_ids, places, numbers, size = [], [], _Numbers(), 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = marked_words(text.as_py() or "")
                doc_ids.append(doc_id.as_py())
                places.append(np.fromiter(map(numbers.__getitem__, words), IDS, len(words)))
                size += len(text.as_py() or "")
                if size >= BLOCK_CHARACTERS:
                    yield block(number, doc_ids, places, numbers)
                    number += 1
                    doc_ids, places, numbers, size = [], [], _Numbers(), 0
        if doc_ids:
            yield block(number, doc_ids, places, numbers)

    return cut


def _segment(model: str) -> Callable:
    """Segments each distinct word of a part once; returns every block's words as the
    lengths of their runs of ids and the ids."""

    def segment(part: pa.Table) -> pa.Table:
        library, numbers = processor(model), _Numbers()
        asked = []
        for words in part["words"]:
            found = zstandard.decompress(words.as_py()).decode().split(MARKER)
            asked.append(np.fromiter(map(numbers.__getitem__, found), np.int64, len(found)))
        ids, ends = [], []
        for word in numbers:
            # The library adds the first marker, except to nothing.
            ids += library.encode(word) if word else [library.piece_to_id(MARKER)]
            ends.append(len(ids))
        ids, ends = np.array(ids, IDS), np.array(ends)
        found = [runs(ids, ends, chosen) for chosen in asked]
        return pa.table(
            {
                "block": part["block"],
                "part": part["part"],
                "ids": pa.array([_pack(i) for i, _ in found], pa.binary()),
                "lengths": pa.array([_pack(np.diff(e, prepend=0)) for _, e in found], pa.binary()),
            }
        )

    return segment


def _together(model: str) -> Callable:
    """Puts the ids of a block's words back where the words stand."""

    def together(blocks: pa.Table, pieces: pa.Table) -> pa.Table:
        library = processor(model)
        begin, end = (np.array([i], IDS) for i in (library.bos_id(), library.eos_id()))
        pieces = pieces.sort_by("part")
        ids = np.concatenate([np.zeros(0, IDS), *(_unpack(x.as_py()) for x in pieces["ids"])])
        lengths = np.concatenate([np.zeros(0, IDS), *(_unpack(x.as_py()) for x in pieces["lengths"])])
        word_ends = np.cumsum(lengths, dtype=np.int64)
        doc_ids, places = blocks["doc_ids"][0].values, _unpack(blocks["places"][0].as_py())
        ends, batches = np.array(blocks["ends"][0].values), []
        for at in range(0, len(ends), SLICE):  # bounds the memory of ids
            first = ends[at - 1] if at else 0
            upto = ends[at : at + SLICE]
            found, run_ends = runs(ids, word_ends, places[first : upto[-1]])
            cuts = np.append(0, run_ends)[upto - first]
            texts = [np.concatenate([begin, text, end]) for text in np.split(found, cuts)[:-1]]
            columns = (
                doc_ids.slice(at, SLICE),
                pa.array([text.tobytes() for text in texts], pa.binary()),
                pa.array([library.decode(text.tolist()) for text in texts], pa.string()),
            )
            batches.append(pa.RecordBatch.from_arrays(list(columns), schema=ENCODED))
        return pa.Table.from_batches(batches, schema=ENCODED)

    return together
