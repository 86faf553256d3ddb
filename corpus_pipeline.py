"""From raw documents to packed training sequences.

Each stage takes (spark, documents, tables_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm import exact_copies, language, near_copies, packing, toxicity
from trailmark.llm.queries import vocabulary
from trailmark.sources.tables import read_table
from trailmark.workspace import materialize

#: Texts in a learned language have more of its usual n-grams than this, even with
#: few documents to learn from; those in a related language have about half.
LEAST_KNOWN = 0.6


def _where(documents: DataFrame, found: Column, condition: Column) -> DataFrame:
    """The documents for which ``condition`` on ``found`` is true, whatever their
    columns are called."""
    return documents.select(F.struct("*").alias("row"), found.alias("found")).where(condition).select("row.*")


def without_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that are more likely toxic than not."""
    tagger = toxicity.learn_toxicity(documents, read_table(spark, tables_dir, "labels"))
    return _where(documents, toxicity.toxicity_of("text", tagger), F.col("found.score") < 0.5)


def in_known_language(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without letters, and those in none of the known languages."""
    model = language.learn_languages(documents)
    return _where(documents, language.language_of("text", model), F.col("found.known") >= LEAST_KNOWN)


def without_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return exact_copies.drop_copies(documents)


def without_near_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_copies.drop_near_copies(documents)


def packed(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Lays the documents' tokens out in sequences of 2048."""
    return packing.pack_documents(documents, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("language ID", in_known_language),
    ("exact dedup", without_copies),
    ("near-dedup", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn over the table ``documents``."""
    documents = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        documents = materialize(stage(spark, documents, tables_dir), name.replace(" ", "-"))
    return documents
