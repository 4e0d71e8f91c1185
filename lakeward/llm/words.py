"""Vectorized word splitting and hashing that avoids creating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from lakeward.llm.arrays import lengths_to_offsets, concat_ranges

SEED = 42
_HASH_BATCH_SIZE = 1 << 13

# The five primes of the XXH64 specification.
PRIME_1, PRIME_2, PRIME_3, PRIME_4, PRIME_5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)

# Lookup tables mapping each byte to a character class. A word is a run of one class; class 0 marks separators.
_WHITESPACE_BYTES = string.whitespace.encode()
_ALPHANUMERIC_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
NON_WHITESPACE = bytes(byte not in _WHITESPACE_BYTES for byte in range(256))
ALPHANUMERIC = bytes(byte in _ALPHANUMERIC_BYTES for byte in range(256))
ALPHANUMERIC_OR_PUNCTUATION = bytes(map(sum, zip(NON_WHITESPACE, ALPHANUMERIC)))


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return xxh64(self.data, self.starts, self.ends)


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets delimiting them. Nulls are treated as empty."""
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary_texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``concat_texts``."""
    offsets_buffer = pa.py_buffer(np.ascontiguousarray(offsets, np.int64))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def as_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings. Nulls become empty strings, and invalid UTF-8 is replaced with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to Python bytes. Nulls are treated as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def split_words(
    texts: pa.Array, class_table: bytes = NON_WHITESPACE, *, lower: bool = False
) -> Words:
    """Split each text into words. ``lower`` lowercases ASCII letters only."""
    data, offsets = concat_texts(texts)
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.empty(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[word_runs]
    return Words(
        data.lower() if lower else data,
        starts,
        boundaries[word_runs + 1],
        np.searchsorted(starts, offsets),
    )


def ngram_starts(offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each n-gram that fits within a segment, and offsets grouping them by segment."""
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    return concat_ranges(offsets[:-1], counts), lengths_to_offsets(counts)


def ngram_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Hash every complete n-gram ``values[i:i + n]``."""
    count = max(len(values) - n + 1, 0)
    return row_hashes([values[offset : offset + count] for offset in range(n)])


def row_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash for each row of the given integer columns, independent of their dtypes."""
    hashes = np.full(len(columns[0]), PRIME_5)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        rows = slice(start, start + _HASH_BATCH_SIZE)
        for column in columns:
            hashes[rows] = _avalanche(
                hashes[rows] + column[rows].astype(np.uint64, copy=False)
            )
    return hashes


def xxh64(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the XXH64 hash of each ``data[start:end]``. The common case, strings under 32 bytes, is vectorized."""
    lengths = ends - starts
    short_lengths = np.where(lengths < 32, lengths, 0).astype(np.uint8)
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)

    hashes = short_lengths + (PRIME_5 + SEED)
    for offset in (0, 8, 16):
        rows = np.flatnonzero(short_lengths >= offset + 8)
        lane = _rotate(uint64_view[starts[rows] + offset] * PRIME_2, 31) * PRIME_1
        hashes[rows] = _rotate(hashes[rows] ^ lane, 27) * PRIME_1 + PRIME_4
    tail = uint64_view[starts + (short_lengths & 24)]
    rows = np.flatnonzero(short_lengths & 4 > 0)
    hashes[rows] = (
        _rotate(hashes[rows] ^ ((tail[rows] & 0xFFFFFFFF) * PRIME_1), 23) * PRIME_2
        + PRIME_3
    )
    tail[rows] >>= 32
    for offset in range(3):
        rows = np.flatnonzero(short_lengths & 3 > offset)
        hashes[rows] = (
            _rotate(hashes[rows] ^ ((tail[rows] >> 8 * offset & 0xFF) * PRIME_5), 11)
            * PRIME_1
        )
    hashes = _avalanche(hashes)

    rows = np.flatnonzero(lengths >= 32)
    spans = zip(starts[rows].tolist(), ends[rows].tolist())
    hashes[rows] = np.fromiter(
        (xxhash.xxh64_intdigest(data[start:end], SEED) for start, end in spans),
        np.uint64,
    )
    return hashes


def _rotate(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)


def _avalanche(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 33) * PRIME_2
    values = (values ^ values >> 29) * PRIME_3
    return values ^ values >> 32
