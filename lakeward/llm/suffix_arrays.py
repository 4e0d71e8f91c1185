"""NumPy routines for the suffix index: suffix sampling and repeated window detection.

A *window* is any ``width`` consecutive bytes of a text. The suffix arrays are sparse (Grabowski and Raniszewski,
"Sampling the suffix array with minimizers", SPIRE 2015): among the suffixes that start in a window and have
``depth`` bytes inside it, the one with the smallest hash is its minimizer, or *anchor*. Equal windows have the same
anchor, so sorting only the anchors, and only to that depth, misses no matches. Adjacent windows usually share an
anchor; the text they cover together is the anchor's *segment*.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lakeward.llm.arrays import lengths_to_offsets, is_repeated, run_offsets
from lakeward.llm.words import PRIME_1, PRIME_2

# An anchor is shared by ``windows`` windows and lies ``lead`` bytes after ``start``, the offset of the first one.
# In periodic text, ``copies`` consecutive identical segments are represented by the first of them.
ANCHOR_DTYPE = np.dtype(
    [("start", "<i4"), ("lead", "<i4"), ("windows", "<i4"), ("copies", "<i4")]
)

_POSITION_BITS = 20
_WINDOWS_PER_BATCH = 1 << 16


def choose_anchors(
    data: bytes, offsets: np.ndarray, width: int, depth: int
) -> np.ndarray:
    """Return the anchors of all windows contained in one of the texts ``data[offsets[i]:offsets[i + 1]]``."""
    anchor_batches = [np.empty(0, ANCHOR_DTYPE)]
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        for batch_start in range(start, end - width + 1, _WINDOWS_PER_BATCH):
            anchors = _compute_anchors(
                data[
                    batch_start : min(batch_start + _WINDOWS_PER_BATCH + width - 1, end)
                ],
                width,
                depth,
            )
            anchors["start"] += batch_start
            anchor_batches.append(anchors)
    return np.concatenate(anchor_batches, dtype=ANCHOR_DTYPE)


def heads(data: bytes, positions: np.ndarray, length: int) -> np.ndarray:
    """Return a zero-padded matrix with the ``length``-byte prefix of the suffix at each position."""
    return sliding_window_view(np.frombuffer(data + bytes(length), np.uint8), length)[
        positions
    ]


def find_repeated_windows(
    data: bytes, offsets: np.ndarray, leads: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the segment index, first window and exclusive end of each run of repeated windows in the segments.

    Segments are sorted twice: by the suffix starting at the anchor, and by the reversed text before it. Two
    windows at the same distance from their anchors are equal if they fall in the same interval of both sort
    orders. The comparison uses the raw bytes and never enumerates pairs.
    """
    anchors = offsets[:-1] + leads
    forward = _SuffixOrder(data, anchors, offsets[1:] - anchors)
    backward = _SuffixOrder(data[::-1], len(data) - anchors, leads)
    repeated_mask = np.zeros((len(leads), leads.max() + 2), bool)
    for lead, rows in _iter_match_candidates(backward.longest, forward.longest, width):
        interval_ids = backward.interval(rows, lead) * len(leads) + forward.interval(
            rows, width - lead
        )
        repeated_mask[rows, leads[rows] - lead] = is_repeated(interval_ids)
    segment_indices, edges = np.divmod(
        np.flatnonzero(np.diff(repeated_mask.ravel(), prepend=False)),
        repeated_mask.shape[1],
    )
    return segment_indices[::2], edges[::2], edges[1::2]


class _SuffixOrder:
    """Suffix array and longest common prefix (LCP) array for the suffixes at ``positions``, truncated to ``lengths``."""

    def __init__(self, data: bytes, positions: np.ndarray, lengths: np.ndarray):
        size = int(lengths.max()) + 1
        suffixes = heads(data, positions, size) * (
            np.arange(size, dtype=np.int32) < lengths[:, None].astype(np.int32)
        )
        order = np.lexsort((lengths, suffixes.view(f"S{size}").ravel()))
        suffixes = suffixes[order]
        lengths = lengths[order]
        mismatches = suffixes[1:] != suffixes[:-1]
        mismatches[:, -1] = True
        lcp = np.minimum(
            mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
        )
        self._common = np.append(0, lcp)
        self._rank = np.argsort(order)
        self.longest = np.maximum(self._common, np.append(lcp, 0))[self._rank]

    def interval(self, rows: np.ndarray, length: int) -> np.ndarray:
        """Return LCP interval IDs. Two suffixes share an ID if and only if their first ``length`` bytes are equal."""
        return np.cumsum(self._common < length)[self._rank[rows]]


def _iter_match_candidates(
    backward_lcp: np.ndarray, forward_lcp: np.ndarray, width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window-to-anchor distance with the segments whose matches are long enough in both directions."""
    for lead in range(
        max(width - int(forward_lcp.max()), 0), int(backward_lcp.max()) + 1
    ):
        yield lead, np.flatnonzero(
            (backward_lcp >= lead) & (forward_lcp >= width - lead)
        )


def _compute_anchors(text: bytes, width: int, depth: int) -> np.ndarray:
    block_hashes = np.ndarray(len(text) - 7, "<u8", text, strides=1) * PRIME_1
    n_suffixes = len(text) - depth + 1
    hashes = (block_hashes[:n_suffixes] + (block_hashes[depth - 8 :] >> 29)) * PRIME_2
    # Pack the position into the low bits, so it can be recovered from the minimum and ties resolve to the leftmost.
    packed_hashes = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        n_suffixes, dtype=np.uint64
    )
    minimizers = _sliding_minimum(packed_hashes, width - depth + 1)

    runs = run_offsets(minimizers)
    anchors = np.empty(len(runs) - 1, ANCHOR_DTYPE)
    anchors["start"], anchors["windows"], anchors["copies"] = (
        runs[:-1],
        runs[1:] - runs[:-1],
        1,
    )
    anchors["lead"] = (minimizers[runs[:-1]] & (1 << _POSITION_BITS) - 1).view(
        np.int64
    ) - runs[:-1]
    return _merge_periodic_anchors(np.frombuffer(text, np.uint8), anchors, width)


def _merge_periodic_anchors(
    text: np.ndarray, anchors: np.ndarray, width: int
) -> np.ndarray:
    """Merge consecutive anchors whose segments are identical.

    Without this, a run of one repeated byte would produce an anchor at every position.
    """
    starts = anchors["start"]
    periods = anchors["windows"]
    candidates = np.flatnonzero(
        (periods[1:] == periods[:-1]) & (anchors["lead"][1:] == anchors["lead"][:-1])
    )
    if not len(candidates):
        return anchors
    is_run_start = np.ones(len(anchors) + 1, bool)
    for period in np.unique(periods[candidates]).tolist():
        rows = candidates[periods[candidates] == period]
        region_start = starts[rows[0]]
        length = period + width - 1
        region = text[region_start : starts[rows[-1]] + period + length]
        mismatches = lengths_to_offsets(region[period:] != region[:-period])
        is_run_start[rows + 1] = (
            mismatches[starts[rows] - region_start + length]
            > mismatches[starts[rows] - region_start]
        )
    run_starts = np.flatnonzero(is_run_start)
    merged = anchors[run_starts[:-1]]
    merged["copies"] = np.diff(run_starts)
    return merged


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
