"""Helpers for flat NumPy arrays segmented by offsets. Segment ``i`` is ``offsets[i]:offsets[i + 1]``."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum each segment, returning zero for empty ones. The segments must extend to the end of ``values``."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros(len(non_empty), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def has_equal_neighbour(values: np.ndarray) -> np.ndarray:
    equals_previous = np.zeros(len(values) + 1, bool)
    equals_previous[1:-1] = values[1:] == values[:-1]
    return equals_previous[1:] | equals_previous[:-1]


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    order = np.argsort(values)
    is_duplicate = np.empty(len(values), bool)
    is_duplicate[order] = has_equal_neighbour(values[order])
    return is_duplicate


def find_matching_indices(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices into ``sorted_values`` and ``targets`` for all equal pairs. ``sorted_values`` must be sorted."""
    starts = np.searchsorted(sorted_values, targets, "left")
    counts = np.searchsorted(sorted_values, targets, "right") - starts
    return concat_ranges(starts, counts), np.repeat(np.arange(len(targets)), counts)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans into sorted, disjoint spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def slices_by_size(sizes, max_size: int) -> Iterator[slice]:
    """Batch items into consecutive slices with a total size up to ``max_size``. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def bit_masks(width: int, max_set_bits: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``max_set_bits`` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for count in range(max_set_bits + 1)
        for bits in combinations(range(width), count)
    ]


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that can represent them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
