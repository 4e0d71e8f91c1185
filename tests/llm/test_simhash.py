"""Tests for SimHash fingerprints and the trie join against a brute-force all-pairs comparison."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from lakeward.llm.queries import simhash_groups
from lakeward.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from lakeward.llm.trie_join import link_fingerprints
from tests.helpers import values
from tests.llm.samples import EDGE_CASE_TEXTS, documents, collect_sorted, prose, words


def fingerprint(text: str | None) -> int:
    tokens = words(text, lower=True)
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(node_count: int, edges) -> list[int]:
    """Label each node in ``range(node_count)`` with the smallest node ID in its connected component."""
    labels = np.arange(node_count)
    for a, b in edges:
        labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
    return labels.tolist()


def brute_force_clusters(fingerprints: list[int], max_distance: int) -> list[int]:
    array = np.array(fingerprints, np.uint64)
    return find_connected_components(
        len(fingerprints),
        np.argwhere(
            np.triu(np.bitwise_count(array[:, None] ^ array) <= max_distance, 1)
        ),
    )


def test_corpus_groups_match_brute_force(spark, corpus, corpus_texts):
    doc_ids = list(corpus_texts)
    fingerprints = list(map(fingerprint, corpus_texts.values()))
    expected = [
        (doc_id, f"{fp:016x}", doc_ids[root])
        for doc_id, fp, root in zip(
            doc_ids, fingerprints, brute_force_clusters(fingerprints, 2)
        )
    ]
    assert [
        tuple(row.values()) for row in collect_sorted(simhash_groups(spark, corpus))
    ] == expected


def test_near_duplicate_grouping_is_transitive(spark):
    tokens = prose(0, 3400).split()
    texts = [" ".join(tokens[start : start + 3000]) for start in range(400)]
    fingerprints = list(map(fingerprint, texts))
    component_ids = [
        row["component_id"]
        for row in collect_sorted(find_near_duplicate_groups(documents(spark, texts)))
    ]
    assert component_ids == brute_force_clusters(fingerprints, 2)
    assert (
        max(
            (fp ^ fingerprints[root]).bit_count()
            for fp, root in zip(fingerprints, component_ids)
        )
        > 4
    )


@pytest.mark.parametrize(
    "distance, capacity", [(0, 100), (2, 100_000), (2, 400), (3, 1000)]
)
def test_trie_join_components_match_brute_force(spark, distance, capacity):
    rng = np.random.default_rng(distance)
    fingerprints = {
        0,
        1,
        2**63,
        2**64 - 1,
        *rng.integers(0, 2**64, 50, np.uint64).tolist(),
    }
    fingerprints |= {
        0xABCDEF1 << 36 | low_bits for low_bits in rng.integers(0, 2**36, 500).tolist()
    }
    while len(fingerprints) < 1500:
        sample = rng.choice(np.array(sorted(fingerprints), np.uint64), 100).tolist()
        fingerprints |= {
            fp ^ sum(1 << int(bit) for bit in rng.choice(64, rng.integers(1, 5), False))
            for fp in sample
        }
    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    edges = link_fingerprints(
        spark.createDataFrame(zip(signed), "fingerprint long"), distance, capacity
    ).collect()
    component_ids = find_connected_components(
        len(signed), [(signed.index(a), signed.index(b)) for a, b in edges]
    )
    assert component_ids == brute_force_clusters(sorted(fingerprints), distance)


def test_dense_cluster_yields_one_spanning_tree_per_trie(spark):
    edges = link_fingerprints(spark.range(4096).toDF("fingerprint"), 2).collect()
    assert len(edges) == 3 * 4095 and set(find_connected_components(4096, edges)) == {0}


def test_handles_edge_case_texts_and_large_duplicate_group(spark, no_broadcast):
    long_text = prose(0, 120_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "THREE spaced words",
        "a b c d",
        long_text,
        long_text + " more",
        *[prose(1, 50)] * 300,
    ]
    fingerprints = list(map(fingerprint, texts))
    rows = collect_sorted(find_near_duplicate_groups(documents(spark, texts)))
    assert [row["fingerprint"] % 2**64 for row in rows] == fingerprints
    assert [row["component_id"] for row in rows] == brute_force_clusters(
        fingerprints, 2
    )


def test_keeps_one_document_per_group(spark):
    long_text = prose(1, 2000)
    short_text = prose(2, 50)
    texts = [
        long_text,
        long_text + " more",
        long_text,
        short_text,
        short_text,
        None,
        "",
        short_text,
    ]
    docs = documents(spark, texts, [5, 4, 6, 7, 7, 9, 8, None])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "component_id") == [
        (doc_id, "own component_id") for doc_id in (4, 7, 8)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
