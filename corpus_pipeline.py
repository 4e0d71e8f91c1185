"""Convert raw documents to training tokens with a five-stage pipeline built on ``lakeward.llm``.

Each stage takes the session, the previous stage's output, and the directory containing ``labels`` and
``benchmark``. All stages except the last preserve their input columns, and all accept an empty DataFrame.
For null and duplicate row handling, see the operator that each stage calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from lakeward.llm.corpus import PIECE_MODEL, read_table, tokenizer_path
from lakeward.llm.decontamination import drop_contaminated
from lakeward.llm.pieces import encode_pieces
from lakeward.llm.quality import (
    fit_log_ratios,
    filter_by_quality,
    select_trusted_documents,
)
from lakeward.llm.repeats import deduplicate_long_passages
from lakeward.llm.simhash import drop_near_duplicates
from lakeward.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or dissimilar to those labelled good."""
    trusted_docs = select_trusted_documents(docs, read_table(spark, sf_dir, "labels"))
    return filter_by_quality(docs, fit_log_ratios(trusted_docs, docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (3-word shingles, linked at Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages over 50 words or 400 bytes, drop documents left empty, and recompute ``n_chars``."""
    deduplicated = deduplicate_long_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    n_chars = coalesce(
        length("text").cast(docs.schema["n_chars"].dataType), col("n_chars")
    )
    return deduplicated.withColumn("n_chars", n_chars)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token IDs and verify that they decode to the original text."""
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
