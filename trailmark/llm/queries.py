"""Corpus jobs over stored tables: one function of (spark, tables_dir) each."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmark.llm import centroids as centroid_clusters
from trailmark.llm import (
    chunked_encoding,
    exact_copies,
    language,
    near_copies,
    packing,
    shards,
    token_files,
    toxicity,
    vector_codes,
    vector_search,
    word_pieces,
)
from trailmark.sources.tables import read_table
from trailmark.workspace import new_dir


def vocabulary(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors most similar to every fiftieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), vector_search.quantized("embedding").alias("vector")
    )
    return vector_search.top_k(vectors, vectors.where("id % 50 = 0"), k=5)


def token_files_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and read back where each one lies."""
    path = new_dir(spark, "token-files")
    documents = read_table(spark, tables_dir, "documents")
    token_files.write_token_files(documents, path, vocabulary("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are the same text but for white space, and which stays."""
    return exact_copies.find_copies(read_table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    encoded = chunked_encoding.encode_and_decode(
        read_table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    packed = packing.pack_documents(
        read_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json")
    )
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of nearly equal row counts that keep equal texts together."""
    return shards.balanced_shards(read_table(spark, tables_dir, "documents"), shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 3-word shingles."""
    return near_copies.find_near_copies(
        read_table(spark, tables_dir, "documents"), words=3, percent=85
    )


def _remainder(divisor: int) -> Column:
    """CRC-32 of the id's text, modulo ``divisor``: splits off the held-out rows."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents").withColumn(
        "held_out", F.coalesce(_remainder(4) == 2, F.lit(False))
    )
    model = language.learn_languages(documents.where("not held_out"))
    found = language.language_of("text", model)
    return documents.select("doc_id", "held_out", found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(_remainder(5) != 0)
    found = toxicity.toxicity_of("text", toxicity.learn_toxicity(documents, labels))
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out")
    return documents.select("doc_id", held_out, found.alias("found")).select(
        "doc_id",
        "held_out",
        "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        "found.spans",
    )


def pieced_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    encoded = word_pieces.encode_and_decode(
        read_table(spark, tables_dir, "documents"), vocabulary("piece_bpe_32k.model")
    )
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of the vectors with 64 components, with how tight each one is."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector")
    )
    found, centroids = centroid_clusters.cluster_vectors(vectors, clusters=8, rounds=10, width=64, seed=3)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    # At most eight rows.
    sums = (
        found.groupBy("cluster")
        .agg(F.sum("distance").alias("cluster_inertia"))
        .withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
        .withColumn("centroid_sha256", F.element_at(F.lit(digests or [""]), F.col("cluster") + 1))
    )
    return found.join(F.broadcast(sums), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def vector_codes_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight-byte codes for all vectors, with the error they make per vector and label."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label"
    )
    found, books = vector_codes.compress_vectors(vectors, parts=8, entries=16, rounds=6, scale=4096)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return found.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
