"""Predefined queries that run each operator with production settings on a directory of corpus tables.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``pages``, each as ``<name>.parquet``.
Large outputs are reported as digests so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolstay.functions import alias_exprs
from poolstay.llm.embedding_dedup import find_similar_vectors
from poolstay.llm.jaccard_join import find_similar_documents
from poolstay.llm.packing import chunk_documents, pack_chunks
from poolstay.llm.page_differencing import extract_main_text
from poolstay.llm.quality_classifier import (
    QualityModel,
    score_documents,
    train_classifier,
)
from poolstay.llm.quality_rules import evaluate_documents, build_language_profiles
from poolstay.llm.substring_dedup import remove_repeated_spans
from poolstay.llm.token_counts import count_tokens
from poolstay.llm.word_codec import round_trip

TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
REPEAT_WORDS = 35
SHINGLE_WORDS = 5
MIN_JACCARD = 0.75
MIN_COSINE = 0.98
MIN_QUALITY = 0.7

_IS_HELD_OUT = "crc32(cast(doc_id AS string)) % 4 = 2"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality classifier on the corpus labels, holding out a quarter of the IDs for evaluation."""
    train_labels = (
        read_table(spark, folder, "labels")
        .filter(f"NOT ({_IS_HELD_OUT})")
        .select("doc_id", *alias_exprs(label="quality"))
    )
    return train_classifier(read_table(spark, folder, "documents"), train_labels)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the length of its longest prefix within a 512-token limit."""
    return count_tokens(read_table(spark, folder, "documents"), TOKEN_LIMIT)


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's number of words in repeated 35-word windows and a digest of the remaining text."""
    cleaned = remove_repeated_spans(
        read_table(spark, folder, "documents").select("doc_id", "text"), REPEAT_WORDS
    )
    normalized_text_sql = (
        r"trim(regexp_replace(coalesce(text, ''), r'\s{2,}|[\t-\r]', ' '))"
    )
    return cleaned.select(
        "document.doc_id",
        "n_words",
        "n_removed",
        *alias_exprs(kept_sha256=f"sha2({normalized_text_sql}, 256)"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted quality score and whether its label was held out from training."""
    scored = score_documents(
        read_table(spark, folder, "documents"),
        quality_model(spark, folder),
        MIN_QUALITY,
    )
    return scored.select(
        "doc_id", *alias_exprs(held_out=_IS_HELD_OUT), "score", "predicted"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their five-word shingles."""
    return find_similar_documents(
        read_table(spark, folder, "documents"), SHINGLE_WORDS, MIN_JACCARD
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate links and cluster among embeddings with the same label."""
    return find_similar_vectors(read_table(spark, folder, "embeddings"), MIN_COSINE)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's position and token ID checksum."""
    chunks = chunk_documents(
        read_table(spark, folder, "documents"), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_chunks(
        chunks.select("*", *alias_exprs(ids_crc32="crc32(ids)")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, returning digests of its token IDs and decoded text."""
    decoded = round_trip(read_table(spark, folder, "documents"))
    digests = alias_exprs(
        n_tokens="cast(size(ids) AS bigint)",
        ids_sha256="sha2(concat_ws(' ', cast(ids AS array<string>)), 256)",
        decoded_sha256="sha2(text, 256)",
    )
    return decoded.select("doc_id", *digests)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return extract_main_text(read_table(spark, folder, "pages"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, distance from the corpus-derived language profiles, and filter decision."""
    docs = read_table(spark, folder, "documents")
    return evaluate_documents(docs, build_language_profiles(docs))
