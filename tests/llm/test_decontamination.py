"""Test benchmark contamination detection against a brute-force sliding-window scan."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from lakeward.llm.corpus import read_table
from lakeward.llm.decontamination import (
    RADIUS,
    HammingIndex,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from lakeward.llm.queries import benchmark_contamination
from lakeward.llm.words import SEED, ngram_hashes
from tests.helpers import values
from tests.llm.samples import EDGE_CASE_TEXTS, documents, collect_sorted, prose

PREAMBLE = "answer the following question in one word "
BENCHMARK_ITEMS = [
    prose(100, 60),
    prose(101, 14),
    PREAMBLE + prose(102, 20),
    PREAMBLE + prose(103, 20),
    "Zyx wvu",
    "",
    None,
]


def benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def folded_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").casefold())


def shingles(words: list[str], width: int) -> list[tuple]:
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def fingerprint(shingle_weights: Counter) -> int:
    def hash_shingle(shingle):
        hashes = np.array(
            [xxhash.xxh64_intdigest(word, SEED) for word in shingle], np.uint64
        )
        return ngram_hashes(hashes, len(shingle)).item()

    hash_weights = {
        hash_shingle(shingle): weight for shingle, weight in shingle_weights.items()
    }
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(w for h, w in hash_weights.items() if h >> bit & 1)
        > shingle_weights.total()
    )


def brute_force_window_matches(texts: list, items: list, radius: int) -> list[tuple]:
    shingles_by_item = {
        i: shingles(words, min(5, len(words)))
        for i, words in enumerate(map(folded_words, items))
        if words
    }
    doc_freq = Counter(
        shingle
        for item_shingles in shingles_by_item.values()
        for shingle in set(item_shingles)
    )

    def compute_tf_idf(terms: list) -> Counter:
        idf = {
            s: round(16 * (1 + math.log(len(shingles_by_item) / max(doc_freq[s], 1))))
            for s in terms
        }
        return Counter(
            {shingle: count * idf[shingle] for shingle, count in Counter(terms).items()}
        )

    max_similarity = {}
    for doc_id, text in enumerate(texts):
        for item_id, item_shingles in shingles_by_item.items():
            doc_shingles = shingles(folded_words(text), len(item_shingles[0]))
            item_weights = compute_tf_idf(item_shingles)
            for start in range(max(len(doc_shingles) - len(item_shingles), 0) + 1):
                window_weights = compute_tf_idf(
                    doc_shingles[start : start + len(item_shingles)]
                )
                similarity = (window_weights & item_weights).total() / (
                    window_weights | item_weights
                ).total()
                if (
                    similarity >= 0.8
                    and (
                        fingerprint(window_weights) ^ fingerprint(item_weights)
                    ).bit_count()
                    <= radius
                ):
                    max_similarity[doc_id, item_id] = max(
                        max_similarity.get((doc_id, item_id), 0), similarity
                    )
    return sorted((*pair, similarity) for pair, similarity in max_similarity.items())


@pytest.mark.parametrize(
    "radius, shingles_per_part", [(RADIUS, 1000), (6, 1000), (RADIUS, 30)]
)
def test_find_leaks_matches_brute_force_scan(spark, radius, shingles_per_part):
    long_item = BENCHMARK_ITEMS[0].split()
    texts = [
        f"{prose(1, 30)} {BENCHMARK_ITEMS[0].upper()} {prose(2, 30)} ({BENCHMARK_ITEMS[1]})",
        *(
            " ".join([prose(i, 9), *long_item[:i], "edited", *long_item[i + 1 :]])
            for i in range(0, 60, 6)
        ),
        " ".join(long_item[:-7]),
        " ".join(long_item[:30]),
        " ".join(long_item[30:]),
        PREAMBLE + prose(3, 20),
        BENCHMARK_ITEMS[3] * 3,
        "so ZYX, wvu!",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    leaks_df = find_leaks(
        docs_df,
        benchmark(spark, BENCHMARK_ITEMS),
        radius=radius,
        shingles_per_part=shingles_per_part,
    )
    expected = brute_force_window_matches(texts, BENCHMARK_ITEMS, radius)
    assert values(leaks_df, "doc_id", "item_id", "similarity") == expected
    assert {(0, 0, 1.0), (0, 1, 1.0), (16, 4, 1.0)} < set(expected)
    assert not {12, 13, 14} & {doc_id for doc_id, _, _ in expected}


@pytest.mark.parametrize("radius", [0, 3, 4, 11, RADIUS])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 50, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, rng.integers(radius + 3), False))
        for _ in range(400)
    ]
    queries = rng.choice(fingerprints, 400) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(
        np.bitwise_count(queries[:, None] ^ fingerprints) <= radius
    ).tolist()
    assert (
        sorted(map(list, HammingIndex(fingerprints).within(queries, radius)))
        == expected
    )


def test_recall_is_at_least_90_percent_just_above_threshold(spark):
    """One edit changes 5 of an item's 46 shingles, giving a similarity of 41 / 51."""
    items = [prose(seed, 50).split() for seed in range(300)]
    docs_df = documents(
        spark, [" ".join([*item[:20], "edited", *item[21:]]) for item in items]
    )
    leaks = values(
        find_leaks(docs_df, benchmark(spark, map(" ".join, items))),
        "doc_id",
        "item_id",
        "similarity",
    )
    assert all(
        (doc_id, similarity) == (item_id, 41 / 51)
        for doc_id, item_id, similarity in leaks
    )
    assert len(leaks) >= 0.9 * len(items)


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, corpus, corpus_texts
):
    items = [
        " ".join(folded_words(text))
        for text in values(read_table(spark, corpus, "benchmark"), "text")
    ]
    expected_flags = [
        any(item in " ".join(folded_words(text)) for item in items)
        for text in corpus_texts.values()
    ]
    assert [
        row["contaminated"]
        for row in collect_sorted(benchmark_contamination(spark, corpus))
    ] == expected_flags
    assert any(expected_flags)


def test_handles_long_texts_duplicates_ties_and_null_ids(spark):
    texts = [
        f"{prose(0, 200_000)} {BENCHMARK_ITEMS[1]}",
        BENCHMARK_ITEMS[1],
        BENCHMARK_ITEMS[1],
        BENCHMARK_ITEMS[0],
        b"clean \xff",
    ]
    docs_df = documents(spark, texts, [1, 2, 2, None, 3])
    items_df = benchmark(spark, BENCHMARK_ITEMS[:2] * 2, [None, 9, None, 8])
    flags = [
        tuple(row.values())
        for row in collect_sorted(flag_contaminated(docs_df, items_df))
    ]
    assert flags == [
        (None, True, 1, None, 1),
        (1, True, 2, 8, 1),
        *[(2, True, 2, 8, 1)] * 2,
        (3, False, 0, None, 0),
    ]
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and values(clean_df, "doc_id") == [3]


def test_handles_empty_tables(spark):
    assert values(
        drop_contaminated(documents(spark, BENCHMARK_ITEMS[:1]), benchmark(spark, [])),
        "doc_id",
    ) == [0]
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
