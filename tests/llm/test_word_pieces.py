"""Encoding by distinct words, against the library's encoding of whole texts."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from trailmark.llm import word_pieces
from trailmark.llm.queries import pieced_documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [
    None, "", " ", "   ", "a", " a", "a ", "a  b   ", "▁", " ▁a▁ b", "one two  two one",
    "x\ny\tz <s> </s> <unk> <0x41>", "½ 漢字 \U0001f600 b", "a\x00b  \n  c", "w" * 3000, " " * 5000 + "x", " \n " * 40,
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def whole(library, text):
    ids = library.encode(text or "", add_bos=True, add_eos=True)
    return ids, library.decode(ids)


def test_equals_the_library(spark, library, monkeypatch):
    table = spark.createDataFrame(list(enumerate(TEXTS * 2)), "doc_id long, text string").repartition(3)
    table = table.withColumn("ids", F.lit("other column"))
    for size in (10, word_pieces.BLOCK_CHARACTERS):  # a block for each document, and one for all
        monkeypatch.setattr(word_pieces, "BLOCK_CHARACTERS", size)
        monkeypatch.setattr(word_pieces, "PART_CHARACTERS", size)
        found = word_pieces.encode_and_decode(table, MODEL).collect()
        assert len(found) == len(TEXTS) * 2
        for r in found:
            ids, decoded = whole(library, TEXTS[r.doc_id % len(TEXTS)])
            assert (np.frombuffer(r.ids, "<u4").tolist(), r.decoded) == (ids, decoded)


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert word_pieces.encode_and_decode(table, MODEL).collect() == []


def test_marked_words_make_up_the_text():
    for text in filter(None, TEXTS):
        words = word_pieces.marked_words(text)
        assert " ".join(words) == text.replace("▁", " ")
        assert all(" " not in word.lstrip(" ") for word in words)


def test_stored_documents(spark, odd, library):
    stored = {}
    for r in spark.read.parquet(f"{odd}/documents.parquet").collect():
        ids, decoded = whole(library, r.text)
        digests = (hashlib.sha256(np.array(ids, "<u4").tobytes()), hashlib.sha256(decoded.encode()))
        stored.setdefault(r.doc_id, []).append((len(ids), *(d.hexdigest() for d in digests)))
    found = {}
    for r in pieced_documents(spark, odd).collect():
        found.setdefault(r.doc_id, []).append((r.n_tokens, r.ids_sha256, r.decoded_sha256))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in stored.items()}
