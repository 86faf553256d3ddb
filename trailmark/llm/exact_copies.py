"""Exact copies of documents, found with a Bloom filter in two passes.

The first pass sets every text's bits in a filter and keeps those that were set
more than once.  The second pass tests each row against them: a text that
misses one of its bits is unique and stays where it is; only the rest is
shuffled and compared.  False positives cost a shuffle, never a wrong result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.llm.bloom import bloom_filter, mark_possible, words_for
from trailmark.workspace import Scratch, materialize

#: ``[\x20\x09-\x0D]``, which two equal texts may differ in.
SPACES = " \t\n\x0b\x0c\r"

def fingerprint(text: str = "text") -> Column:
    """SHA-256 of the text without white space, as lower-case hex."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), SPACES, ""), 256)


def _best() -> Column:
    """Of equal texts the longest original stays, then the smallest id."""
    return F.struct("length", F.negative("doc_id").alias("id"))


def find_copies(documents: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``keep_id`` (the copy that stays),
    ``group_size``, ``kept`` and ``text_sha256``.

    A null text counts as empty; empty and blank texts are copies of each
    other.  Rows that repeat both text and ``doc_id`` are marked alike.  Other
    columns are ignored.
    """
    keys = materialize(
        documents.select(
            "doc_id",
            fingerprint().alias("key"),
            F.length(F.coalesce("text", F.lit(""))).alias("length"),
        ),
        "fingerprints",
    )
    words = words_for(keys.count())
    repeated = materialize(bloom_filter(keys, "key", words, rows=2), "filter")
    marked = mark_possible(keys, F.col("key"), repeated, words, "maybe_copied")
    possible = marked.where("maybe_copied")
    # Written out, so that the join below can split a key with very many rows.
    groups = materialize(
        possible.groupBy("key")
        .agg(F.count("*").alias("group_size"), F.max(_best()).alias("best"))
        .select("key", "group_size", F.negative("best.id").alias("keep_id")),
        "copies",
    )
    copied = possible.select("key", "doc_id").join(groups, "key")
    unique = marked.where("not maybe_copied").select(
        "key", "doc_id", F.lit(1).cast("long").alias("group_size"), F.col("doc_id").alias("keep_id")
    )
    return copied.unionByName(unique).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("key").alias("text_sha256"),
    )


def drop_copies(documents: DataFrame) -> DataFrame:
    """The documents with one row of each group of equal texts, all columns kept.

    The row that stays is the one ``find_copies`` names; of repeated rows, one.
    """
    columns = documents.columns
    rows = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"),
        "doc_id",
        fingerprint().alias("key"),
        F.length(F.coalesce("text", F.lit(""))).alias("length"),
    )
    with Scratch(documents.sparkSession) as scratch:
        keys = scratch.table(rows.select("key"), "fingerprints")
        words = words_for(keys.count())
        repeated = materialize(bloom_filter(keys, "key", words, rows=2), "filter")
    marked = mark_possible(rows, F.col("key"), repeated, words, "maybe_copied")
    best = marked.where("maybe_copied").groupBy("key").agg(F.max_by("row", _best()).alias("row"))
    return marked.where("not maybe_copied").select("row.*").unionByName(best.select("row.*"))
