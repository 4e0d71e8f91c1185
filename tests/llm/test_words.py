"""Tests for the vectorized text helpers against plain Python equivalents."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeward.llm.arrays import merge_spans, slices_by_size
from lakeward.llm.words import (
    ALPHANUMERIC,
    ALPHANUMERIC_OR_PUNCTUATION,
    NON_WHITESPACE,
    SEED,
    split_words,
    xxh64,
)

fast_settings = settings(max_examples=60, deadline=None, database=None)

PATTERNS = {
    NON_WHITESPACE: rb"\S+",
    ALPHANUMERIC: rb"[0-9A-Za-z\x80-\xff]+",
    ALPHANUMERIC_OR_PUNCTUATION: rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+",
}


def test_hashes_equal_xxh64_at_every_length():
    data = np.random.default_rng(0).bytes(100)
    starts = np.arange(101)
    hashes = xxh64(data, starts, np.full(101, 100))
    assert hashes.tolist() == [
        xxhash.xxh64_intdigest(data[start:], SEED) for start in starts
    ]


@fast_settings
@given(
    st.lists(st.none() | st.text("aZ9 \n\x0b,!é\x00😀")),
    st.sampled_from(list(PATTERNS)),
)
def test_split_words_respects_text_boundaries(texts, char_classes):
    result = split_words(pa.array(["cut off", *texts], pa.string())[1:], char_classes)
    words = [result.data[start:end] for start, end in zip(result.starts, result.ends)]
    words_by_text = [
        words[start:end] for start, end in zip(result.bounds, result.bounds[1:])
    ]
    assert words_by_text == [
        re.findall(PATTERNS[char_classes], (text or "").encode()) for text in texts
    ]


@fast_settings
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 5))))
def test_merged_spans_preserve_coverage_without_overlap_or_adjacency(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    merged_starts, merged_ends = merge_spans(starts, starts + lengths)
    points = {
        point for start, length in spans for point in range(start, start + length)
    }
    assert [
        point
        for start, end in zip(merged_starts, merged_ends)
        for point in range(start, end)
    ] == sorted(points)
    assert (merged_starts[1:] > merged_ends[:-1]).all()


def test_oversized_item_gets_its_own_slice():
    assert list(slices_by_size([2, 2, 9, 1], 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]
