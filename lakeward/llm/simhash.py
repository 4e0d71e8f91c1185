"""Near-duplicate detection with SimHash fingerprints (Charikar, STOC 2002).

Documents are aggregated by fingerprint, so any number of exact duplicates contributes a single row to the trie
join. Finding the groups reads the text once and never shuffles it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, min_by, struct

from lakeward.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from lakeward.llm.tasks import Columns, map_texts, select_document_fields
from lakeward.llm.trie_join import link_fingerprints
from lakeward.llm.words import split_words, xxh64
from lakeward.operators.components import connected_components
from lakeward.operators.joins import exclude_keys, filter_by_keys, skew_join
from lakeward.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` for each row.

    Text is lowercased (A to Z only) and split on ASCII whitespace. A shingle is ``shingle_words`` words joined by
    a space, or all words of a shorter text. A bit is set if it is set in the XXH64 hash of more than half of the
    shingles, counting duplicates. Ties leave the bit unset, and null or blank text has a fingerprint of zero.
    """

    def compute_simhash(texts: pa.Array) -> Columns:
        hashes, offsets = _shingle_hashes(texts, shingle_words)
        fingerprints = np.zeros(len(texts), np.uint64)
        thresholds = np.diff(offsets) // 2
        for bit in range(64):
            bit_counts = segment_sums((hashes >> bit & 1).view(np.int64), offsets)
            fingerprints |= (bit_counts > thresholds).astype(np.uint64) << bit
        return {"fingerprint": fingerprints.view(np.int64)}

    return select_document_fields(
        docs, map_texts("text", compute_simhash, "fingerprint long")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row, including duplicate rows.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``; zero is not treated specially.
    ``component_id`` is the smallest ``doc_id`` in the row's connected component. Rows with a null ID are linked
    too, but never supply the component ID. Other columns are ignored, and empty input returns an empty result.
    """
    fingerprints_df = materialize(compute_fingerprints(docs, shingle_words))
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components_df = connected_components(
        link_fingerprints(distinct_df.select("fingerprint"), max_distance)
    )
    linked_df = materialize(
        distinct_df.join(components_df.toDF("fingerprint", "component"), "fingerprint")
    )
    labels_df = linked_df.groupBy("component").agg(F.min("first_id").alias("linked_id"))
    labeled_df = skew_join(
        linked_df, labels_df, "component", spread="fingerprint"
    ).select("fingerprint", "linked_id")
    groups_df = distinct_df.join(labeled_df, "fingerprint", "left")
    groups_df = materialize(
        groups_df.select(
            "fingerprint", coalesce("linked_id", "first_id").alias("component_id")
        )
    )
    return skew_join(fingerprints_df, groups_df, "fingerprint", spread="doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group, preserving all columns.

    If several rows share that ID, the one whose text sorts first is kept. Rows with a null ID are dropped. There
    are few IDs to drop, so a Bloom filter on them lets most documents skip the shuffle.
    """
    grouped_by_id = find_near_duplicate_groups(
        docs, shingle_words, max_distance
    ).groupBy("doc_id")
    id_stats_df = grouped_by_id.agg(
        bool_or(col("doc_id") == col("component_id")).alias("is_first"),
        count("*").alias("rows"),
    )
    duplicates_df = materialize(id_stats_df.filter("NOT is_first OR rows > 1"))
    keyed_df = docs.select("doc_id", struct("*").alias("document")).filter(
        "doc_id IS NOT NULL"
    )
    deduped_df = exclude_keys(keyed_df, duplicates_df.select("doc_id"))
    tied_ids_df = duplicates_df.filter("is_first").select("doc_id")
    if not tied_ids_df.isEmpty():
        first_row = min_by("document", struct("document.text"))
        deduped_df = deduped_df.union(
            filter_by_keys(keyed_df, "doc_id", tied_ids_df)
            .groupBy("doc_id")
            .agg(first_row)
        )
    return deduped_df.select("document.*")


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes and each text's offsets into them.

    Words are copied with one trailing space each, so every shingle is a slice of a single buffer.
    """
    words = split_words(texts, lower=True)
    padded_lengths = words.ends - words.starts + 1
    offsets = lengths_to_offsets(padded_lengths)
    buffer = np.frombuffer(words.data + b" ", np.uint8)[
        concat_ranges(words.starts, padded_lengths)
    ]
    buffer[offsets[1:] - 1] = ord(" ")

    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    ends = np.minimum(
        starts + shingle_words, np.repeat(words.bounds[1:], shingle_counts)
    )
    return xxh64(
        buffer.tobytes(), offsets[starts], offsets[ends] - 1
    ), lengths_to_offsets(shingle_counts)
