"""Tests for substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from lakeward.llm.queries import repeated_passages
from lakeward.llm.repeats import (
    MinLength,
    remove_batch_repeats,
    remove_repeats,
    deduplicate_long_passages,
    deduplicate_substrings,
)
from lakeward.llm.suffix_arrays import choose_anchors
from lakeward.llm.suffix_index import SuffixIndex
from tests.helpers import stopped_at, values
from tests.llm.samples import EDGE_CASE_TEXTS, documents, collect_sorted, prose


def brute_force_remove_repeats(texts: list, width: int) -> list[tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    encoded_texts = [
        text.encode() if isinstance(text, str) else text or b"" for text in texts
    ]
    counts = Counter(
        hash(text[offset : offset + width])
        for text in encoded_texts
        for offset in range(len(text) - width + 1)
    )
    results = []
    for text in encoded_texts:
        removal_mask = bytearray(len(text))
        for offset in range(len(text) - width + 1):
            if counts[hash(text[offset : offset + width])] > 1:
                removal_mask[offset : offset + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def count_repeated_passage_bytes(texts: list[bytes]) -> list[int]:
    """Count each text's bytes in repeated spans of over 50 whole words or at least 400 bytes."""

    def meets_min_length(text: bytes, start: int, end: int) -> bool:
        word_count = sum(
            start <= word.start() and word.end() <= end
            for word in re.finditer(rb"\S+", text)
        )
        return end - start >= 400 or word_count > 50

    return [
        sum(end - start for start, end in spans if meets_min_length(text, start, end))
        for text, (spans, _) in zip(texts, brute_force_remove_repeats(texts, 200))
    ]


def outcome(result_df) -> list[tuple[list, bytes]]:
    rows = collect_sorted(result_df.select("document.doc_id", "spans", "kept"))
    return [
        ([tuple(span.values()) for span in row["spans"]], row["kept"] or b"")
        for row in rows
    ]


def generate_repetitive_texts(seed: int, width: int) -> list[bytes]:
    """Generate byte strings by concatenating slices of shared sources, periodic runs and random noise."""
    rng = random.Random(seed)
    sources = [bytes(rng.choices(b"ab\0\xff", k=4 * width)) for _ in range(3)]

    def generate_segment() -> bytes:
        start = rng.randrange(2 * width)
        length = rng.randrange(width // 2, 2 * width)
        periodic_run = (rng.randbytes(rng.choice([1, 2, 7, width // 3])) * length)[
            :length
        ]
        return rng.choice(
            [
                rng.choice(sources)[start : start + length],
                periodic_run,
                rng.randbytes(length // 4),
            ]
        )

    return [
        b"".join(generate_segment() for _ in range(rng.randrange(5))) for _ in range(80)
    ]


def test_corpus_deduplication_matches_brute_force(spark, corpus, corpus_texts):
    texts = list(corpus_texts.values())
    sizes = [len(text.encode()) for text in texts]
    reference_results = brute_force_remove_repeats(texts, 400)
    expected = [
        (
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
            size - len(remaining) + passage_bytes,
        )
        for size, (spans, remaining), passage_bytes in zip(
            sizes,
            reference_results,
            count_repeated_passage_bytes(
                [remaining for _, remaining in reference_results]
            ),
        )
    ]
    assert [
        tuple(row.values())[1:]
        for row in collect_sorted(repeated_passages(spark, corpus))
    ] == expected


def test_reports_repeated_passage_over_50_words_even_under_400_bytes(spark, tmp_path):
    over_word_limit, at_word_limit, over_byte_limit = (
        " ".join(f"{count}w{i:02}" for i in range(count)) for count in (51, 50, 90)
    )
    texts = [
        f"{left} {passage} {right}"
        for passage in (over_word_limit, at_word_limit, over_byte_limit)
        for left, right in ("()", "[]")
    ]
    documents(spark, [*texts, None]).write.parquet(str(tmp_path / "documents.parquet"))
    removed_counts = values(
        repeated_passages(spark, str(tmp_path)),
        "doc_id",
        "n_removed",
        "n_removed_with_passages",
    )
    assert [row[1:] for row in removed_counts] == [(0, 307)] * 2 + [(0, 0)] * 2 + [
        (541, 541)
    ] * 2 + [(0, 0)]


@pytest.mark.parametrize(
    "width, batches, max_group", [(8, 1, 8192), (30, 3, 3), (400, 2, 8192), (400, 4, 2)]
)
def test_repetitive_texts_match_brute_force(spark, tmp_path, width, batches, max_group):
    texts = generate_repetitive_texts(batches, width)
    index = SuffixIndex(spark, str(tmp_path), width)
    result_df = remove_batch_repeats(
        index, index.add(documents(spark, texts), batches), max_group=max_group
    )
    assert outcome(result_df) == brute_force_remove_repeats(texts, width)


def test_edge_case_long_and_boundary_texts_match_brute_force(spark):
    passage = prose(1, 300).encode()
    long_text = prose(2, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(b"%d%s%d" % (i, passage[:400], i) for i in (1, 2)),
        *(b"%d%s%d" % (i, passage[500:899], i) for i in (3, 4)),
        passage[1000:1200],
        passage[1200:1400],
        passage[1000:1400],
        long_text + long_text[60_000:70_000],
        "a" * 200_000,
        "b" * 400,
        "c" * 401,
    ]
    docs = documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    assert outcome(remove_repeats(docs, batches=1)) == brute_force_remove_repeats(
        texts, 400
    )


def test_detects_frequent_passage_across_shards(spark):
    texts = [
        f"{prose(seed, 4)} {prose(0, 90)} {prose(-seed, 4)}" for seed in range(1, 200)
    ]
    assert outcome(
        remove_repeats(documents(spark, texts), batches=2)
    ) == brute_force_remove_repeats(texts, 400)


def test_index_merges_equal_sized_levels_and_recovers_from_failed_commit(
    spark, tmp_path
):
    texts = generate_repetitive_texts(9, 30)
    level_sizes = []
    for start in range(0, 80, 16):
        index = SuffixIndex(spark, str(tmp_path), 30)
        docs = documents(spark, texts[start : start + 16])
        if start == 16:
            with stopped_at(index, "_commit"):
                index.add(docs)
        assert (
            outcome(remove_batch_repeats(index, index.add(docs)))
            == brute_force_remove_repeats(texts[: start + 16], 30)[start:]
        )
        level_sizes.append(index.level_sizes)
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    with pytest.raises(ValueError, match="30 bytes"):
        SuffixIndex(spark, str(tmp_path), 31)


@pytest.mark.parametrize(
    "text",
    [prose(0, 20_000), "a" * 100_000, "spam and " * 11_000],
    ids=["prose", "run", "loop"],
)
def test_suffix_array_is_sparse_for_prose_and_periodic_text(text):
    data = text.encode()
    anchors = choose_anchors(data, np.array([0, len(data)]), 400, 64)
    assert (anchors["windows"] * anchors["copies"]).sum() == len(data) - 399
    assert len(anchors) < len(data) / 100


def test_deduplication_preserves_schema_and_utf8_boundaries(spark):
    shared, duplicate = prose(1, 100), prose(2, 100)
    docs = documents(
        spark,
        [f"é{shared}é.", f"ɩ{shared}è!", duplicate, duplicate, None, " "],
        [None, 1, 2, 2, 3, 4],
    )
    deduplicated_df = deduplicate_substrings(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert values(deduplicated_df, "doc_id", "text", "kept") == [
        (doc_id, text, "own kept")
        for doc_id, text in [(None, "."), (1, "!"), (3, None), (4, " ")]
    ]


def test_removes_repeated_passages_of_at_least_51_words_or_400_bytes(spark):
    def make_passage(prefix: str, word_count: int) -> str:
        return " ".join(f"{prefix}{i:03}" for i in range(word_count))

    passages = [
        make_passage("a", 51),
        "".join(make_passage("b", 100).split()),
        make_passage("c", 50),
        "d" * 399,
    ]
    texts = [
        *(text for passage in passages for text in (passage, f"own {passage} words")),
        *EDGE_CASE_TEXTS[:-2],
    ]
    remaining_rows = values(
        deduplicate_long_passages(documents(spark, texts)), "doc_id", "text"
    )
    assert remaining_rows == [
        (1, "own  words"),
        (3, "own  words"),
        *list(enumerate(texts))[4:],
    ]


def test_min_length_preserves_only_repeats_below_threshold(spark):
    rng = random.Random(0)
    source = prose(0, 900).encode()
    segments = [
        source[start : start + rng.randrange(30, 90)]
        for start in rng.choices(range(len(source)), k=120)
    ]
    texts = [b"|".join(segments[i : i + 3]) for i in range(0, 120, 3)]
    expected = []
    for text, (spans, _) in zip(texts, brute_force_remove_repeats(texts, 30)):
        word_spans = [word.span() for word in re.finditer(rb"\S+", text)]
        word_counts = [
            sum(
                start <= word_start and word_end <= end
                for word_start, word_end in word_spans
            )
            for start, end in spans
        ]
        long_spans = [
            (start, end)
            for (start, end), count in zip(spans, word_counts)
            if end - start >= 60 or count >= 8
        ]
        remaining = bytes(
            byte
            for offset, byte in enumerate(text)
            if not any(start <= offset < end for start, end in long_spans)
        )
        expected.append((long_spans, remaining))
    assert expected != brute_force_remove_repeats(texts, 30) and any(
        spans for spans, _ in expected
    )
    assert (
        outcome(
            remove_repeats(
                documents(spark, texts), 30, batches=1, min_length=MinLength(60, 8)
            )
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, []), batches=2).collect() == []


def test_initial_batch_of_short_texts_does_not_limit_index_to_one_shard(
    spark, tmp_path
):
    index = SuffixIndex(spark, str(tmp_path))
    assert (
        outcome(remove_batch_repeats(index, index.add(documents(spark, ["short"] * 2))))
        == [([], b"short")] * 2
    )
    index.add(documents(spark, [prose(0, 3000)]))
    assert len(list(tmp_path.glob("levels/*/*.arrow"))) == 8
