"""Detect benchmark contamination in documents using SimHash over item-length sliding windows.

Texts are case-folded and split into shingles of five alphanumeric words. Shingles are IDF-weighted across items,
so benchmark boilerplate doesn't cause false positives. For each item length, a task

1. generates windows of that many shingles, pruning those with too little overlap with such items to pass step 4;
2. computes their weighted SimHash;
3. looks them up with multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012). Fingerprints within ``radius``
   bits are within ``radius // 4`` bits in one of their four blocks, so probing to that distance finds all of them;
4. verifies each candidate using the exact weighted Jaccard similarity of the shingles.

The corpus is never shuffled. The benchmark is broadcast in size-bounded parts, with one corpus scan per part.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    struct,
)

from lakeward.llm.arrays import (
    bit_masks,
    lengths_to_offsets,
    find_matching_indices,
    list_array,
    merge_spans,
    segment_ids,
    concat_ranges,
)
from lakeward.llm.tasks import Columns, map_texts, map_batches, text_slices
from lakeward.llm.words import (
    ALPHANUMERIC,
    Words,
    as_strings,
    ngram_hashes,
    ngram_starts,
    split_words,
)
from lakeward.operators.joins import exclude_keys, skew_join, union_all
from lakeward.operators.ordering import with_ordered_window_columns
from lakeward.session import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# At a similarity of 0.8, fingerprints differ in 9.7 bits on average and in at most 15 for 97% of all pairs.
RADIUS = 15
# A part's index uses about 50 bytes per shingle. This is a soft limit: a part's last item may exceed it.
SHINGLES_PER_PART = 1_000_000

BLOCKS, BLOCK_BITS = 4, 16
_WEIGHT_SCALE = 16
_PREFILTER_BITS = 22
_WINDOW_CELLS = 1 << 14
_PROBE_BATCH_SIZE = 128


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_similarity: float = MIN_SIMILARITY,
    radius: int = RADIUS,
    shingles_per_part: int = SHINGLES_PER_PART,
) -> DataFrame:
    """Return one row per verified ``doc_id`` and ``item_id`` pair, with the ``similarity`` of its best window.

    The full text is searched. A document shorter than an item is treated as one window. An item with fewer than five
    words is a single shingle, so it requires an exact match. Null texts and texts with no words never match.
    Rows with the same id count as one document or item; an item with no id is reported with a null ``item_id``.
    Other columns are ignored, and either table may be empty.
    """
    items = _weighted_items(benchmark, shingles_per_part)
    match_dfs = [
        docs.sparkSession.createDataFrame(
            [], "doc_id long, item_id long, similarity double"
        )
    ]
    for (part,) in items.select("part").distinct().collect():
        index = _BenchmarkIndex(
            items.filter(col("part") == part).toArrow(), min_similarity, radius
        )
        match_dfs.append(_scan(docs, index))
    return (
        union_all(match_dfs)
        .groupBy("doc_id", "item_id")
        .agg(F.max("similarity").alias("similarity"))
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return one row per input row, summarizing the ``find_leaks`` matches for its ``doc_id``.

    The columns are ``contaminated``, ``n_items``, the most similar ``item_id`` (smallest on a tie; null if
    uncontaminated) and its ``similarity`` (0 if uncontaminated).
    """
    best_id = F.min(struct((-col("similarity")).alias("rank"), "item_id"))["item_id"]
    leaks = find_leaks(docs, benchmark, **options).groupBy(
        col("doc_id").alias("leaked_id")
    )
    leaks = leaks.agg(
        count("*").alias("n_items"),
        best_id.alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    flagged = docs.select("doc_id").join(
        leaks, col("doc_id").eqNullSafe(col("leaked_id")), "left"
    )
    flagged = flagged.withColumn("contaminated", col("n_items").isNotNull()).fillna(
        0, ["n_items", "similarity"]
    )
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "similarity")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows whose ``doc_id`` is reported by ``find_leaks``, preserving all columns."""
    leaked_ids = materialize(
        find_leaks(docs, benchmark, **options).select("doc_id").distinct()
    )
    if not leaked_ids.filter("doc_id IS NULL").isEmpty():
        docs = docs.filter("doc_id IS NOT NULL")
    return exclude_keys(
        docs.select("doc_id", struct("*").alias("document")), leaked_ids
    ).select("document.*")


def weighted_simhash(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute one fingerprint per row of shingle hashes, setting each bit by strict weighted majority vote."""
    bits = np.unpackbits(shingles[..., None].view(np.uint8), axis=2)
    votes = np.einsum("rs,rsb->rb", weights, bits, dtype=np.int64)
    return (
        np.packbits(2 * votes > weights.sum(axis=1, keepdims=True), axis=1)
        .view(np.uint64)
        .ravel()
    )


class HammingIndex:
    """Index for Hamming radius search over fingerprints, with one sorted table per block of bits."""

    def __init__(self, fingerprints: np.ndarray):
        self._prints = fingerprints
        keys = self._keys(fingerprints).ravel()
        order = np.argsort(keys)
        self._sorted_keys = keys[order]
        self._rows = order // BLOCKS

    def within(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
        """Return ``(query position, index row)`` for each pair with a Hamming distance of at most ``radius``."""
        masks = _bit_flip_masks(radius // BLOCKS)
        distinct, inverse = np.unique(queries, return_inverse=True)
        neighbors = defaultdict(set)
        for start in range(0, len(distinct), _PROBE_BATCH_SIZE):
            probes = (
                self._keys(distinct[start : start + _PROBE_BATCH_SIZE])[..., None]
                ^ masks
            )
            entry_idx, probe_idx = find_matching_indices(
                self._sorted_keys, probes.ravel()
            )
            query_ids = start + probe_idx // (BLOCKS * len(masks))
            rows = self._rows[entry_idx]
            in_radius = (
                np.bitwise_count(distinct[query_ids] ^ self._prints[rows]) <= radius
            )
            for query_id, row in zip(
                query_ids[in_radius].tolist(), rows[in_radius].tolist()
            ):
                neighbors[query_id].add(row)
        return (
            (position, row)
            for position, query_id in enumerate(inverse.tolist())
            for row in neighbors[query_id]
        )

    @staticmethod
    def _keys(fingerprints: np.ndarray) -> np.ndarray:
        """Build one key per block, with the block index in the high bits and its value in the low bits."""
        return fingerprints[:, None].view(np.uint16) + (
            np.arange(BLOCKS, dtype=np.int32) << BLOCK_BITS
        )


class _SizeClass:
    """Benchmark items with the same shingle count, stored as a matrix with one row per item."""

    def __init__(self, item_ids: list, shingles: np.ndarray, weights: np.ndarray):
        self.item_ids = item_ids
        self.shingles = shingles
        self.weights = weights
        self.prints = HammingIndex(weighted_simhash(shingles, weights))


class _BenchmarkIndex:
    """Search index over one part of the benchmark."""

    def __init__(self, items: pa.Table, min_similarity: float, radius: int):
        self._min_similarity = min_similarity
        self._radius = radius
        self._widths = items["width"].unique().to_pylist()
        self._unseen_weight = items["unseen_weight"][0].as_py()
        entries = items["shingles"].combine_chunks().flatten()
        shingles = entries.field("shingle").to_numpy().view(np.uint64)
        weights = entries.field("weight").to_numpy()
        sizes = items["size"].to_numpy()
        offsets = lengths_to_offsets(sizes)

        self._classes = {}
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            idx = offsets[rows, None] + np.arange(size)
            self._classes[size] = _SizeClass(
                items["item_id"].take(rows).to_pylist(), shingles[idx], weights[idx]
            )

        postings = np.rec.fromarrays(
            [shingles, sizes[segment_ids(offsets)]], names="shingle,size"
        )
        postings, first = np.unique(postings, return_index=True)
        self._shingles = postings["shingle"].copy()
        self._sizes = postings["size"].copy()
        self._weights = weights[first]
        self._screen = np.zeros(1 << _PREFILTER_BITS, bool)
        self._screen[_prefilter_buckets(self._shingles)] = True

    def search(self, texts: pa.Array) -> dict[tuple[int, int | None], float]:
        """Return the highest similarity for each verified ``(text index, item id)`` pair."""
        words = _words(texts)
        best_scores = defaultdict(float)
        hashes = words.hashes()
        for width in self._widths:
            starts, offsets = ngram_starts(words.bounds, width)
            shingles = ngram_hashes(hashes, width)[starts]
            candidates = np.flatnonzero(self._screen[_prefilter_buckets(shingles)])
            postings, hits = find_matching_indices(self._shingles, shingles[candidates])
            hits = candidates[hits]
            sizes = self._sizes[postings]
            weights = np.full(len(shingles), self._unseen_weight, np.int32)
            weights[hits] = self._weights[postings]
            for size in np.unique(sizes).tolist():
                for rows, idx, in_bounds in self._windows(
                    hits[sizes == size], size, offsets
                ):
                    for window, item_id, similarity in self._verified(
                        shingles[idx], weights[idx] * in_bounds
                    ):
                        pair = int(rows[window]), item_id
                        best_scores[pair] = max(best_scores[pair], similarity)
        return best_scores

    def _windows(
        self, hits: np.ndarray, size: int, offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Yield batches of candidate windows as ``(text indices, shingle indices, in-bounds mask)``.

        ``hits`` are the positions of this size class's shingles. A window must share ``min_similarity`` of the minimum
        item weight, and each hit adds at most the maximum shingle weight, which gives a lower bound on the hit count.
        """
        weights = self._classes[size].weights
        min_hits = max(
            math.ceil(
                self._min_similarity * weights.sum(axis=1).min() / weights.max() - 1e-9
            ),
            1,
        )
        first = hits[: max(len(hits) - min_hits + 1, 0)]
        last = hits[min_hits - 1 :]
        fits_window = last - first < size
        span_starts, span_ends = merge_spans(
            np.maximum(last[fits_window] - size + 1, 0), first[fits_window] + 1
        )
        starts = concat_ranges(span_starts, span_ends - span_starts)
        rows = np.searchsorted(offsets, starts, "right") - 1
        is_valid = (starts + size <= offsets[rows + 1]) | (starts == offsets[rows])
        starts = starts[is_valid]
        rows = rows[is_valid]
        step = max(_WINDOW_CELLS // size, 1)
        for i in range(0, len(starts), step):
            idx = starts[i : i + step, None] + np.arange(size)
            ends = offsets[rows[i : i + step, None] + 1]
            yield rows[i : i + step], np.minimum(idx, ends - 1), idx < ends

    def _verified(
        self, shingles: np.ndarray, weights: np.ndarray
    ) -> Iterator[tuple[int, int | None, float]]:
        items = self._classes[shingles.shape[1]]
        for window, item in items.prints.within(
            weighted_simhash(shingles, weights), self._radius
        ):
            window_bag = _weighted_multiset(shingles[window], weights[window])
            item_bag = _weighted_multiset(items.shingles[item], items.weights[item])
            overlap = (window_bag & item_bag).total()
            if (
                similarity := overlap
                / (window_bag.total() + item_bag.total() - overlap)
            ) >= self._min_similarity:
                yield window, items.item_ids[item], similarity


def _scan(docs: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    """Match ``docs`` against one part's index. Materialize the result so executors hold only one index at a time."""
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                if matches := broadcast_index.value.search(batch["text"][row_slice]):
                    rows, item_ids = map(list, zip(*matches))
                    doc_ids = batch["doc_id"][row_slice].take(rows)
                    yield {
                        "doc_id": doc_ids,
                        "item_id": item_ids,
                        "similarity": list(matches.values()),
                    }

    text_df = docs.select("doc_id", col("text").cast("string"))
    leaks = materialize(
        map_batches(
            text_df, search_batches, "doc_id long, item_id long, similarity double"
        )
    )
    broadcast_index.unpersist()
    return leaks


def _weighted_items(benchmark: DataFrame, shingles_per_part: int) -> DataFrame:
    """Return each distinct item that has at least one word, with its weighted ``shingles`` and broadcast ``part``.

    Weights are the IDF ``1 + ln(items / items with the shingle)``, scaled to integers so that sums are exact.
    """

    def shingle_texts(texts: pa.Array) -> Columns:
        words = _words(texts)
        widths = np.clip(words.counts, 1, SHINGLE_WORDS)
        hashes = [
            ngram_hashes(*item)
            for item in zip(np.split(words.hashes(), words.bounds[1:-1]), widths)
        ]
        values = np.concatenate(hashes).view(np.int64)
        return {
            "width": widths,
            "hashes": list_array(values, lengths_to_offsets(list(map(len, hashes)))),
        }

    distinct = benchmark.select(col("item_id").cast("long"), "text").distinct()
    items = distinct.select(
        "item_id",
        map_texts("text", shingle_texts, "width int, hashes array<long>").alias("item"),
    )
    items = items.select(
        monotonically_increasing_id().alias("item_no"), "item_id", "item.*"
    )
    items = materialize(items).withColumn("size", F.size("hashes")).filter("size > 0")
    n_items = max(items.count(), 1)

    def idf(doc_freq):
        return F.round(_WEIGHT_SCALE * (1 + log(n_items / doc_freq))).cast("int")

    doc_freqs = (
        items.select(explode(array_distinct("hashes")).alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    weights = doc_freqs.select("shingle", idf(col("count")).alias("weight"))
    weighted = skew_join(
        items.select("item_no", explode("hashes").alias("shingle")), weights, "shingle"
    )
    grouped = weighted.groupBy("item_no").agg(
        collect_list(struct("shingle", "weight")).alias("shingles")
    )
    offsets = with_ordered_window_columns(
        items.drop("hashes"), [], ["item_no"], sums={"end": "size"}
    )
    part = floor((col("end") - col("size")) / shingles_per_part)
    return materialize(
        offsets.join(grouped, "item_no").withColumns(
            {"part": part, "unseen_weight": idf(lit(1))}
        )
    )


def _words(texts: pa.Array) -> Words:
    return split_words(
        pa.array([text.casefold() for text in as_strings(texts)], pa.large_string()),
        ALPHANUMERIC,
    )


def _weighted_multiset(shingles: np.ndarray, weights: np.ndarray) -> Counter:
    bag = Counter()
    for shingle, weight in zip(shingles.tolist(), weights.tolist()):
        bag[shingle] = bag.get(shingle, 0) + weight
    return bag


def _prefilter_buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> 64 - _PREFILTER_BITS).view(np.int64)


@cache
def _bit_flip_masks(most: int) -> np.ndarray:
    return np.array(bit_masks(BLOCK_BITS, min(most, BLOCK_BITS)), np.int32)
