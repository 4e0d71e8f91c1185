"""Quality filtering with two heuristic rules and a likelihood ratio between trusted text and the raw corpus.

Unigrams and bigrams of words and punctuation runs are hashed into buckets. One multinomial over the buckets is
fitted on the trusted documents and one on all documents (Xie et al., "Data selection for language models via
importance resampling", NeurIPS 2023). A document's score is the mean of ``log(trusted / raw)`` over its n-grams.
There is no sampling: every document is counted and compared with the same threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from lakeward.llm.arrays import is_repeated, segment_ids, segment_sums
from lakeward.llm.tasks import (
    Columns,
    map_texts,
    map_batches,
    numbers,
    select_document_fields,
    text_slices,
)
from lakeward.llm.words import (
    ALPHANUMERIC_OR_PUNCTUATION,
    NON_WHITESPACE,
    Words,
    as_bytes,
    ngram_hashes,
    ngram_starts,
    split_words,
)
from lakeward.operators.joins import filter_by_keys

BUCKETS = 1 << 17
NGRAM_ORDERS = (1, 2)
PSEUDO_COUNT = 5.0
MAX_BROADCAST_IDS = 2_000_000
# In nats per n-gram: drop documents whose n-grams average over 20% less likely in trusted text than in the corpus.
THRESHOLD = float(np.log(0.8))

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
SYMBOLS = b"#*$%&|<>"
_STARTS_NO_WORD_CHARACTER = bytes(
    byte for byte in range(256) if not NON_WHITESPACE[byte] or 0x80 <= byte < 0xC0
)

_VERDICT = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, log_ratio double"""


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents with at least one ``labels`` row of ``quality`` 1 and ``toxic`` 0. Null labels don't qualify.

    The trusted ids are counted and broadcast if there are at most ``MAX_BROADCAST_IDS``; otherwise a shuffle join
    is used.
    """
    texts = docs.select("doc_id", "text")
    trusted_ids = labels.filter("quality = 1 AND toxic = 0").select("doc_id")
    if trusted_ids.count() <= MAX_BROADCAST_IDS:
        return texts.join(broadcast(trusted_ids), "doc_id", "left_semi")
    return filter_by_keys(texts, "doc_id", trusted_ids)


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, buckets: int = BUCKETS
) -> np.ndarray:
    """Estimate ``log(trusted / raw)`` for each bucket. Return all zeros if either DataFrame has no words.

    The raw counts are scaled to the trusted total before both are smoothed, so buckets too rare to distinguish
    the distributions get a near-zero weight, regardless of how small the trusted set is.
    """
    trusted_counts = _count_buckets(trusted, buckets)
    raw_counts = _count_buckets(raw, buckets)
    if not raw_counts.any():
        return np.zeros(buckets)
    expected_counts = raw_counts * (trusted_counts.sum() / raw_counts.sum())
    return np.log((trusted_counts + PSEUDO_COUNT) / (expected_counts + PSEUDO_COUNT))


def score_quality(
    docs: DataFrame, log_ratios: np.ndarray, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute quality metrics for each row of ``docs``, including duplicates and null ids. Extra columns are ignored.

    Words are delimited by ASCII whitespace, and null text has no words. The result contains ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``);
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by 5-grams that occur more than once in the text;
    - ``base_failed``: true if there are fewer than 10 words, or over 20% of them are in repeated 5-grams;
    - ``kept``: true if ``base_failed`` is false and ``log_ratio`` is at least ``threshold``;
    - ``log_ratio``: the mean log ratio over the whole text, or 0 if it has no words.
    """
    return select_document_fields(docs, _quality_column(docs, log_ratios, threshold))


def filter_by_quality(
    docs: DataFrame, log_ratios: np.ndarray, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, preserving all columns. Requires no shuffle."""
    return docs.filter(_quality_column(docs, log_ratios, threshold)["kept"])


def _quality_column(
    docs: DataFrame, log_ratios: np.ndarray, threshold: float
) -> Column:
    log_ratios_bc = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def score_batch(texts: pa.Array) -> Columns:
        words = split_words(texts)
        text_bytes = as_bytes(texts)
        repeat_counts = _count_repeated_words(words)
        base_failed = (words.counts < MIN_WORDS) | (
            100 * repeat_counts > MAX_REPEAT_PERCENT * words.counts
        )
        scores = _mean_log_ratios(texts, log_ratios_bc.value)
        return {
            "n_words": words.counts,
            "word_chars": [
                len(text.translate(None, _STARTS_NO_WORD_CHARACTER))
                for text in text_bytes
            ],
            "n_symbols": [
                len(text) - len(text.translate(None, SYMBOLS)) for text in text_bytes
            ],
            "n_dup_lines": [_count_duplicate_lines(text) for text in text_bytes],
            "n_repeat_words": repeat_counts,
            "base_failed": base_failed,
            "kept": ~base_failed & (scores >= threshold),
            "log_ratio": scores,
        }

    return map_texts("text", score_batch, _VERDICT)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, offsets = ngram_starts(words.bounds, REPEAT_WINDOW)
    window_hashes = ngram_hashes(words.hashes(), REPEAT_WINDOW)[starts] + segment_ids(
        offsets
    ).astype(np.uint64)
    is_covered = np.zeros(len(words.starts), bool)
    is_covered[starts[is_repeated(window_hashes), None] + np.arange(REPEAT_WINDOW)] = (
        True
    )
    return segment_sums(is_covered, words.bounds)


def _hashed_ngram_features(
    texts: pa.Array, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the bucket index of every n-gram and the per-text offsets into that array."""
    tokens = split_words(texts, ALPHANUMERIC_OR_PUNCTUATION)
    hashes = tokens.hashes()
    for order in NGRAM_ORDERS:
        starts, offsets = ngram_starts(tokens.bounds, order)
        yield (ngram_hashes(hashes, order)[starts] % buckets).astype(np.intp), offsets


def _mean_log_ratios(texts: pa.Array, log_ratios: np.ndarray) -> np.ndarray:
    totals = np.zeros(len(texts))
    ngram_counts = np.zeros(len(texts))
    for features, offsets in _hashed_ngram_features(texts, len(log_ratios)):
        totals += segment_sums(log_ratios[features], offsets, np.float64)
        ngram_counts += np.diff(offsets)
    return totals / np.maximum(ngram_counts, 1)


def _count_buckets(docs: DataFrame, buckets: int) -> np.ndarray:
    """Count n-grams per hash bucket.

    Counts are aggregated map-side, so each task shuffles, and the driver collects, at most one row per bucket.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for rows in text_slices(batch["text"]):
                for features, _ in _hashed_ngram_features(batch["text"][rows], buckets):
                    counts += np.bincount(features, minlength=buckets)
        yield {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}

    counts_df = map_batches(
        docs.select(col("text").cast("string")), count_partition, "bucket int, n long"
    )
    bucket_ids, totals = numbers(
        counts_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow(), "bucket", "n"
    )
    return np.bincount(bucket_ids, totals, buckets)
