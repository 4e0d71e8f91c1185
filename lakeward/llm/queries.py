"""Queries that run each operator with default parameters on a full table from a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from lakeward.llm.corpus import PIECE_MODEL, WORD_TOKENIZER, read_table, tokenizer_path
from lakeward.llm.decontamination import flag_contaminated
from lakeward.llm.kneser_ney import fit_ngram_model, score_texts
from lakeward.llm.language import fit_languages, identify_languages
from lakeward.llm.licenses import scan_licenses
from lakeward.llm.pieces import encode_pieces
from lakeward.llm.quality import fit_log_ratios, score_quality, select_trusted_documents
from lakeward.llm.repeats import LONG_PASSAGE, PASSAGE_MATCH_BYTES, remove_repeats
from lakeward.llm.simhash import find_near_duplicate_groups
from lakeward.llm.token_files import read_token_files, write_token_files
from lakeward.llm.warc import read_archives, write_archives
from lakeward.session import scratch_path, short_lived_shuffles

END_ID = 1


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and filter flags, using documents labelled good and non-toxic as the trusted set."""
    docs = read_table(spark, data_dir, "documents")
    trusted_docs = select_trusted_documents(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, fit_log_ratios(trusted_docs, docs))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the corpus is ``held_out`` from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=4)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, storing duplicate payloads as revisit records, and read back the metadata."""
    archive_dir = scratch_path(spark)
    write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    records = read_archives(spark, archive_dir, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, and report the most similar matching item."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license names and license text in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("matches")


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode to the original text."""
    return encode_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_path(PIECE_MODEL)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document removal stats and a digest of the kept text.

    A passage of over 50 words can be shorter than 400 bytes, so a second pass removes any that still repeat in the
    remaining text. ``n_removed_with_passages`` is the total number of bytes removed by both passes.
    """
    kept_bytes = coalesce("kept", lit(b""))
    with short_lived_shuffles(spark):
        first_pass_df = remove_repeats(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        ).select(
            "document.doc_id",
            "n_bytes",
            (col("n_bytes") - octet_length(kept_bytes)).alias("n_removed"),
            size("spans").cast("long").alias("n_spans"),
            sha2(kept_bytes, 256).alias("kept_sha256"),
            kept_bytes.cast("string").alias("text"),
        )
        second_pass_df = remove_repeats(
            first_pass_df, PASSAGE_MATCH_BYTES, batches=1, min_length=LONG_PASSAGE
        )
    total_removed = col("document.n_bytes") - octet_length(kept_bytes)
    return second_pass_df.select(
        "document.*", total_removed.alias("n_removed_with_passages")
    ).drop("text")


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model of the corpus. A tenth of the corpus is ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, folds=10)
    model = fit_ngram_model(docs.filter(~held_out), scratch_path(spark))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to seekable files, read them back, and return each document's offset, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    token_dir = scratch_path(spark)
    write_token_files(
        docs, token_dir, tokenizer_path(WORD_TOKENIZER), END_ID, by_word=True
    )
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _in_fold(fold: int, folds: int) -> Column:
    """Build a fold membership predicate from the CRC-32 of ``doc_id`` as a string. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
