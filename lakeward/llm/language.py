"""Language identification using multinomial naive Bayes over hashed character n-grams.

Spark counts the n-grams of every labelled text by language and hash bucket. The log-probability matrix is
broadcast, and each task multiplies it by the sparse count matrix of a batch of texts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakeward.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    run_offsets,
    segment_sums,
)
from lakeward.llm.tasks import (
    Columns,
    map_texts,
    map_batches,
    numbers,
    select_document_fields,
    text_slices,
)
from lakeward.llm.words import as_strings

UNDETERMINED = "und"
BUCKET_BITS = 16
LONGEST_NGRAM = 4
PSEUDO_COUNT = 0.1
# Caps the matrix that is collected and broadcast at 64 MB: 256 languages at the default bucket count.
MAX_MATRIX_CELLS = 1 << 24

_SLICE_BYTES = 1 << 17
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters. ``log_likelihoods`` has one row per language (sorted) and one column per bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    bucket_bits: int


def fit_languages(docs: DataFrame, bucket_bits: int = BUCKET_BITS) -> LanguageModel:
    """Fit a model on the full text of rows with non-null ``text`` and ``lang``. Duplicate rows are counted each time.

    Raises ``ValueError`` if languages times buckets exceeds ``MAX_MATRIX_CELLS``; reduce ``bucket_bits`` in that case.
    """
    labelled = docs.select(
        col("text").cast("string"), col("lang").cast("string")
    ).dropna()
    n_buckets = 1 << bucket_bits
    max_languages = MAX_MATRIX_CELLS >> bucket_bits
    doc_counts = Counter(
        dict(labelled.groupBy("lang").count().limit(max_languages + 1).collect())
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages don't fit a matrix of {n_buckets} buckets"
        )
    languages = sorted(doc_counts)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = defaultdict(lambda: np.zeros(n_buckets, np.int64))
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for row_slice in text_slices(texts, _SLICE_BYTES):
                    for _, features in _ngrams(
                        as_strings(texts[row_slice]), bucket_bits
                    ):
                        counts[language] += np.bincount(features, minlength=n_buckets)
        for language, row in counts.items():
            yield {
                "cell": languages.index(language) * n_buckets + np.flatnonzero(row),
                "n": row[row > 0],
            }

    counts_df = (
        map_batches(labelled, count_ngrams, "cell int, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
    )
    cells, totals = numbers(counts_df.toArrow(), "cell", "n")
    matrix = (
        np.bincount(cells, totals, len(languages) * n_buckets).reshape(-1, n_buckets)
        + PSEUDO_COUNT
    )
    log_likelihoods = np.log(matrix / matrix.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    log_priors = np.log(
        [doc_counts[language] / doc_counts.total() for language in languages]
    )
    return LanguageModel(languages, log_priors, log_likelihoods, bucket_bits)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its posterior probability ``score``, based only on the full ``text``.

    Every row gets a prediction, including duplicates and null ids. The result is ``und`` with score 0 if the text is
    null or has no letters, or if the model has no languages. Ties go to the first language in sort order.
    """
    return select_document_fields(docs, _prediction_column(docs, model))


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> Columns:
        languages = broadcast_model.value.languages
        strings = as_strings(texts)
        predictions = np.full(len(strings), UNDETERMINED, object)
        scores = np.zeros(len(strings))
        rows = [row for row, text in enumerate(strings) if any(map(str.isalpha, text))]
        if languages and rows:
            log_joint = _log_joint(
                [strings[row] for row in rows], broadcast_model.value
            )
            predictions[rows] = np.array(languages, object)[log_joint.argmax(axis=0)]
            scores[rows] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        return {"lang_pred": predictions, "score": scores}

    return map_texts("text", predict, "lang_pred string, score double", _SLICE_BYTES)


def _log_joint(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Return joint log probabilities (languages x texts): log priors plus log likelihoods times CSR n-gram counts."""
    bits = model.bucket_bits
    cell_dtype = np.min_scalar_type(len(texts) << bits)
    cells = np.concatenate(
        [
            rows.astype(cell_dtype) << bits | features
            for rows, features in _ngrams(texts, bits)
        ]
    )
    cells.sort()
    runs = run_offsets(cells)
    cells = cells[runs[:-1]].astype(np.intp)
    counts = np.diff(runs).astype(np.float64)
    features = cells & (1 << bits) - 1
    offsets = np.searchsorted(cells, np.arange(len(texts) + 1) << bits)
    sums = [
        segment_sums(row[features] * counts, offsets, np.float64)
        for row in model.log_likelihoods
    ]
    return np.array(sums) + model.log_priors[:, None]


def _ngrams(
    texts: list[str], bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(text indices, bucket ids)`` for each n-gram length. Texts are lowercased and padded with spaces."""
    padded = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    rows = segment_ids(lengths_to_offsets([len(text) for text in padded])).astype(
        np.uint32
    )
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for offset in range(LONGEST_NGRAM):
        hashes = ((hashes ^ hashes >> 15)[:-1] + code_points[offset:]) * _GOLDEN_RATIO
        in_bounds = rows[: len(hashes)] == rows[offset:]
        yield rows[offset:][in_bounds], hashes[in_bounds] >> 32 - bucket_bits
