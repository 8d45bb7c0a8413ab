"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage consumes the output of the previous one. All stages except the last preserve their input
columns, regardless of name. Empty input produces empty output, and there is no limit on text length.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from poolstay.llm import queries
from poolstay.llm.jaccard_join import drop_near_duplicates
from poolstay.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from poolstay.llm.quality_classifier import filter_by_quality_score
from poolstay.llm.quality_rules import filter_documents, build_language_profiles
from poolstay.llm.storage import materialize, temporary_tables
from poolstay.llm.substring_dedup import remove_repeated_spans
from poolstay.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out short, repetitive or non-prose documents, including those with null or empty text.

    Duplicate rows are either all kept or all dropped. Nulls in other columns have no effect.
    """
    return filter_documents(docs, build_language_profiles(docs))


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that score below 0.7. Null text is scored as empty, and duplicates get the same score.

    The model is trained on the unfiltered documents in ``sf_dir``, because the quality rules have removed most
    negative examples from ``docs``. If there are no usable labels, ``docs`` is returned unchanged.
    """
    model = queries.quality_model(spark, sf_dir)
    return (
        filter_by_quality_score(docs, model, queries.MIN_QUALITY)
        if model.weights.any()
        else docs
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id per near-duplicate cluster and one copy of duplicate rows.

    Documents with no words or a null id belong to no cluster and are always kept.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MIN_JACCARD)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every 35-word span that occurs more than once, and recompute ``n_chars`` for modified documents.

    No rows are dropped: null text stays null, and fully duplicated text becomes an empty string.
    """
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars", when(col("n_removed") > 0, n_chars).otherwise(document.n_chars)
        )
    return (
        remove_repeated_spans(docs, queries.REPEAT_WORDS)
        .select(document.alias("document"))
        .select("document.*")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then assign each chunk and its token ids to a 1,024-token sequence.

    Null or empty text yields only the end-of-document token. All rows are packed, including duplicates and null ids.
    """
    chunks_df = chunk_documents(docs, queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT)
    return pack_chunks(
        chunks_df.withColumn("ids_crc32", crc32("ids")), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each intermediate result to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with temporary_tables(spark) as write_temp_table:
        for _, stage in cleaning_stages:
            docs = write_temp_table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus into training sequences."
    )
    parser.add_argument(
        "corpus", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()
