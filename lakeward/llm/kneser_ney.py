"""An n-gram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Spark counts all n-grams in the corpus without pruning (``ngram_counts``). Counts are stored in sorted hash arrays
(``hash_arrays``) that scoring tasks memory-map, so the model is never fully loaded, broadcast or joined.

A-Z are lowercased, and text is split into words on ASCII whitespace. A text's tokens are its words plus one
end token, and the context of its first words is padded with start tokens.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from lakeward.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from lakeward.llm.files import mounted_path, read_bytes, write_bytes
from lakeward.llm.hash_arrays import MappedTable, Shard
from lakeward.llm.ngram_counts import (
    LOWER_ORDER_COLUMNS,
    count_slices,
    table_folder,
    write_ngrams,
    write_words,
)
from lakeward.llm.tasks import (
    Columns,
    map_texts,
    map_batches,
    select_document_fields,
    text_slices,
)
from lakeward.llm.words import SEED, split_words
from lakeward.session import absolute_path, path_exists, shuffle_partitions

ORDER = 3
SHARD_BYTES = 6 << 20
UNIGRAM_PSEUDO_COUNT = 0.1
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too uniform to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

# Lookups return id 0 for out-of-vocabulary words.
_START_ID, _FIRST_WORD_ID = 1, 2
_END_HASH = xxhash.xxh64_intdigest(b" ", SEED)
_SCORES = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class NgramModel:
    """Model metadata: table location, corpus statistics and smoothing parameters.

    Table names are prefixed with the random ``name`` to avoid collisions with other models on a worker.
    ``discounts[n - 1]`` holds the discounts for order ``n``. ``root`` holds the statistics of the empty context:
    the sum of the order-1 counts, and how many of those counts are 1, 2 and 3+.
    """

    folder: str
    name: str
    order: int
    shards: int
    shard_bytes: int
    n_tokens: int
    n_words: int
    discounts: list[list[float]]
    root: list[int]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        folder = absolute_path(spark, folder)
        return cls(
            **json.loads(read_bytes(f"{folder}/model.json")) | {"folder": folder}
        )


def fit_ngram_model(
    docs: DataFrame, folder: str, order: int = ORDER, shard_bytes: int = SHARD_BYTES
) -> NgramModel:
    """Fit a model on the full ``text`` of every row and save it to ``folder``. Raises ``FileExistsError`` if it exists.

    A null text is treated as empty (end token only). Duplicate rows are counted each time. Other columns are ignored.

    ``shard_bytes`` is the amount of text a task counts at a time; its n-grams use about 40 times as much memory.
    Every slice is partitioned across all shards, so for a large corpus increase it until there are only a few
    thousand shards. It does not affect scores.
    """
    spark = docs.sparkSession
    folder = absolute_path(spark, folder)
    if path_exists(spark, folder):
        raise FileExistsError(f"{folder} exists")
    name = uuid.uuid4().hex
    prefix = f"{folder}/{name}"
    texts = docs.select(col("text").cast("string"))
    total_bytes = (
        texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + order)).first()[0] or 0
    )
    shards = max(total_bytes // shard_bytes + 1, shuffle_partitions(spark))

    word_counts = count_slices(
        texts, lambda batch: [_token_hashes(batch)[0]], shards, shard_bytes
    )
    vocab_stats = write_words(word_counts, prefix, shards, _FIRST_WORD_ID)
    n_words, n_tokens = vocab_stats.agg(F.sum("words"), F.sum("tokens")).first()
    vocabulary = _distribute_table(spark, prefix, 0, shards, 2)

    def extract_ngrams(batch: pa.Array) -> list[np.ndarray]:
        hashes, offsets = _token_hashes(batch)
        padded, positions = _pad_with_start_tokens(
            _mapped(*vocabulary).lookup_frequent(hashes)[1], offsets, order
        )
        return [padded[positions - lag] for lag in reversed(range(order))]

    write_ngrams(
        count_slices(texts, extract_ngrams, shards, shard_bytes), prefix, shards, order
    )
    order_stats = _counts_of_counts(spark, prefix, shards, order)
    unigrams = order_stats[0]
    root = [
        unigrams["total"],
        unigrams["n1"],
        unigrams["n2"],
        unigrams["seen"] - unigrams["n1"] - unigrams["n2"],
    ]
    discounts = [
        estimate_discounts(*(stats[f"n{count}"] for count in range(1, 5)))
        for stats in order_stats
    ]
    model = NgramModel(
        folder, name, order, shards, shard_bytes, n_tokens, n_words, discounts, root
    )
    write_bytes(f"{folder}/model.json", json.dumps(asdict(model)).encode())
    return model


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score the ``text`` of every row in ``docs``, including duplicates and null ids. Other columns are ignored.

    Returns ``doc_id``, ``n_tokens`` (1 for a null or empty text), ``n_known`` (tokens seen in training), ``score``
    (the log10 probability of the full text), per-token ``perplexity``, and ``base_score`` (the log10 probability
    under a unigram model with add-0.1 smoothing). All out-of-vocabulary words share one vocabulary entry, so a
    model trained on an empty table assigns probability 1 to every token.
    """
    spark = docs.sparkSession
    order = model.order
    prefix = f"{model.folder}/{model.name}"
    widths = [2, *[LOWER_ORDER_COLUMNS] * (order - 1), 1]
    tables = [
        _distribute_table(spark, prefix, n, model.shards, width)
        for n, width in enumerate(widths)
    ]

    def score_batch(texts: pa.Array) -> Columns:
        hashes, offsets = _token_hashes(texts)
        counts, ids = _mapped(*tables[0]).lookup_frequent(hashes)
        padded, positions = _pad_with_start_tokens(ids, offsets, order)
        probability = 1 / (model.n_words + 1)
        context_stats = np.array(model.root)[:, None]
        for n, discounts in enumerate(model.discounts, 1):
            table = _mapped(*tables[n])
            ngram_stats = (
                table.lookup(sliding_window_view(padded, n).T)
                if n > 1
                else table.lookup_frequent(padded)
            )
            probability = _interpolate(
                ngram_stats[0, positions - n + 1], context_stats, discounts, probability
            )
            context_stats = ngram_stats[1:].take(positions - n, axis=1)

        unigram_prob = (counts + UNIGRAM_PSEUDO_COUNT) / (
            model.n_tokens + UNIGRAM_PSEUDO_COUNT * (model.n_words + 1)
        )
        scores = segment_sums(np.log10(probability), offsets, np.float64)
        return {
            "n_tokens": np.diff(offsets),
            "n_known": segment_sums(counts > 0, offsets),
            "base_score": segment_sums(np.log10(unigram_prob), offsets, np.float64),
            "score": scores,
            "perplexity": 10 ** (-scores / np.diff(offsets)),
        }

    # Scoring uses about three times as much memory per token as counting.
    return select_document_fields(
        docs, map_texts("text", score_batch, _SCORES, model.shard_bytes // 3)
    )


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate the three discounts for one order from the number of n-grams with counts of 1 to 4."""
    if not (n1 and n2 and n3):
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _interpolate(
    counts: np.ndarray, context: np.ndarray, discounts: list[float], lower: np.ndarray
) -> np.ndarray:
    """Interpolate discounted counts with the lower-order probability, backing off fully for unseen contexts."""
    total, *successor_counts = context
    backoff_mass = sum(
        discount * count for discount, count in zip(discounts, successor_counts)
    )
    discounted = counts - np.array([0, *discounts])[np.minimum(counts, 3)]
    return np.where(
        total > 0, (discounted + backoff_mass * lower) / np.maximum(total, 1), lower
    )


def _token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = [], []
    for row_slice in text_slices(texts):
        words = split_words(texts[row_slice], lower=True)
        hashes.append(np.insert(words.hashes(), words.bounds[1:], np.uint64(_END_HASH)))
        counts.append(words.counts + 1)
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(counts))


def _pad_with_start_tokens(
    ids: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``order - 1`` start tokens to each text. Return the padded ids and each original id's new position."""
    cumulative_padding = (order - 1) * np.arange(1, len(offsets))
    positions = concat_ranges(offsets[:-1] + cumulative_padding, np.diff(offsets))
    padded = np.full(len(ids) + cumulative_padding[-1], _START_ID, ids.dtype)
    padded[positions] = ids
    return padded, positions


def _counts_of_counts(
    spark: SparkSession, prefix: str, shards: int, order: int
) -> list:
    """Return per-order statistics: the number of nonzero counts (``seen``), their sum, and how many are 1 to 4."""

    def summarize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            for n in range(1, order + 1):
                shard = Shard(read_bytes(f"{table_folder(prefix, n)}/{shard_id}"))
                counts, frequencies = (
                    shard.values[0].astype(np.int64),
                    shard.frequencies(),
                )
                histogram = {
                    f"n{count}": [frequencies[counts == count].sum()]
                    for count in range(1, 5)
                }
                yield {
                    "order": [n],
                    "seen": [frequencies[counts > 0].sum()],
                    "total": [frequencies @ counts],
                    **histogram,
                }

    schema = "order int, seen long, total long, n1 long, n2 long, n3 long, n4 long"
    shard_stats = map_batches(spark.range(shards), summarize_shards, schema)
    order_stats = shard_stats.groupBy("order").agg(
        *(F.sum(name).alias(name) for name in shard_stats.columns[1:])
    )
    return sorted(order_stats.collect())


def _distribute_table(
    spark: SparkSession, prefix: str, order: int, shards: int, columns: int
) -> tuple:
    """Return the arguments for ``_mapped``. Tables not on a mounted file system are copied to executors by Spark."""
    table_dir = table_folder(prefix, order)
    if not mounted_path(table_dir):
        spark.sparkContext.addFile(table_dir, recursive=True)
    return mounted_path(table_dir), posixpath.basename(table_dir), shards, columns


@lru_cache(maxsize=8)
def _mapped(mounted: str | None, name: str, shards: int, columns: int) -> MappedTable:
    return MappedTable(mounted or SparkFiles.get(name), shards, columns)
