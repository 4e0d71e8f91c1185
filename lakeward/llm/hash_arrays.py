"""Lookup tables from integer tuples to counts, stored as sorted hash arrays that workers memory-map.

A table is partitioned into shards. Each shard is one file containing four NumPy arrays:

- ``starts``: bucket offsets. The high bits of a row's 64-bit hash select its bucket, which has about 16 entries;
- ``keys``: the hashes, sorted within each bucket. A table may store only the low 32 bits, since the bucket
  implies the high bits; the false positive rate is then about one in 250 million lookups;
- ``ranks``: each key's index into ``values``;
- ``values``: the distinct count tuples, which have low cardinality (Pauls and Klein, ACL 2011).
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib import format as npy

from lakeward.llm.arrays import lengths_to_offsets, downcast_unsigned, run_offsets
from lakeward.llm.files import new_file
from lakeward.llm.words import row_hashes

_BUCKET_ENTRIES = 16
_ALIGNMENT = 64


def assign_shards(columns: Sequence[np.ndarray], n_shards: int) -> np.ndarray:
    """Compute each row's shard id: the last column plus a hash of the other columns, modulo ``n_shards``.

    Rows that differ in only one column are spread across all shards. The last column's remainder can be
    recovered from the shard id, so it doesn't need to be shuffled with the row.
    """
    keys = columns[-1].astype(np.uint64)
    if len(columns) > 1:
        keys += row_hashes(columns[:-1]) >> 1
    return (keys - keys // n_shards * n_shards).astype(np.min_scalar_type(n_shards))


def group_by_shard(shard_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct shard id with its indices in ``shard_ids``, in ascending order."""
    order = np.argsort(shard_ids, kind="stable")
    offsets = run_offsets(shard_ids[order]).tolist()
    return (
        (int(shard_ids[order[start]]), order[start:end])
        for start, end in zip(offsets, offsets[1:])
    )


def write_shard(
    path: str, hashes: np.ndarray, columns: Sequence[np.ndarray], key_type: type
) -> None:
    """Write a shard file from the ``row_hashes`` of its distinct rows and their count columns."""
    n_buckets = len(hashes) // _BUCKET_ENTRIES + 1
    bucket_ids = _assign_buckets(hashes, n_buckets)
    keys = hashes.astype(key_type)
    order = np.argsort(
        hashes if key_type is np.uint64 else bucket_ids.view(np.uint64) << 32 | keys
    )
    value_hashes = row_hashes(columns)
    distinct = np.unique(value_hashes)
    ranks = np.searchsorted(distinct, value_hashes)
    values = np.empty((len(columns), len(distinct)), np.int64)
    for output_column, column in zip(values, columns):
        output_column[ranks] = column
    starts = downcast_unsigned(
        lengths_to_offsets(np.bincount(bucket_ids, minlength=n_buckets))
    )
    with new_file(path) as file:
        for array in (
            starts,
            keys[order],
            downcast_unsigned(ranks)[order],
            downcast_unsigned(values),
        ):
            npy.write_array_header_1_0(file, npy.header_data_from_array_1_0(array))
            file.write(array.tobytes() + bytes(-array.nbytes % _ALIGNMENT))


class Shard:
    """The arrays of one shard, as zero-copy views of ``content``."""

    def __init__(self, content: pa.Buffer | bytes):
        self._starts, self._keys, self._ranks, self.values = _read_arrays(content)

    def frequencies(self) -> np.ndarray:
        """Return the number of keys that reference each entry of ``values``."""
        return np.bincount(self._ranks, minlength=self.values.shape[1])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matched hashes and their indices into ``values``, using vectorized binary search."""
        bucket_ids = _assign_buckets(hashes, len(self._starts) - 1)
        query_keys = hashes.astype(self._keys.dtype)
        position = self._starts[bucket_ids].astype(np.intp)
        remaining = self._starts[bucket_ids + 1] - position
        rows = np.flatnonzero(remaining)
        position = position[rows]
        remaining = remaining[rows]
        query_keys = query_keys[rows]
        for _ in range(int(remaining.max(initial=1) - 1).bit_length()):
            half = remaining >> 1
            position += half * (self._keys[position + half] <= query_keys)
            remaining -= half
        is_match = self._keys[position] == query_keys
        return rows[is_match], self._ranks[position[is_match]]


class MappedTable:
    """A table stored in a local directory. Shards are memory-mapped lazily on first access.

    The operating system loads pages on demand and shares them across all workers on the same host.
    """

    def __init__(self, folder: str, n_shards: int, n_columns: int):
        self._folder = folder
        self._shards = n_shards
        self._columns = n_columns
        self._mapped: dict[int, Shard] = {}

    def lookup_frequent(self, column: np.ndarray) -> np.ndarray:
        """Run ``lookup`` once per distinct value of a single column with many duplicates, such as words."""
        encoded = pa.array(column).dictionary_encode()
        return self.lookup([encoded.dictionary.to_numpy()]).take(
            encoded.indices.to_numpy(), axis=1
        )

    def lookup(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Return the counts for each row, as one array per count column. Missing rows get zeros."""
        hashes = row_hashes(columns)
        values = [np.zeros((self._columns, 1), np.uint8)]
        indices = np.zeros(len(hashes), np.intp)
        offset = 1
        for shard_id, rows in group_by_shard(assign_shards(columns, self._shards)):
            shard = self._shard(shard_id)
            hits, ranks = shard.find(hashes[rows])
            indices[rows[hits]] = offset + np.arange(len(hits))
            values.append(shard.values.take(ranks, axis=1))
            offset += len(hits)
        return np.concatenate(values, axis=1).take(indices, axis=1)

    def _shard(self, shard_id: int) -> Shard:
        if shard_id not in self._mapped:
            with pa.memory_map(f"{self._folder}/{shard_id}") as file:
                self._mapped[shard_id] = Shard(file.read_buffer())
        return self._mapped[shard_id]


def _assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * n_buckets >> 32).view(np.int64)


def _read_arrays(content: pa.Buffer | bytes) -> Iterator[np.ndarray]:
    offset = 0
    while offset < len(content):
        header = io.BytesIO(content[offset : offset + 4 * _ALIGNMENT])
        npy.read_magic(header)
        shape, _, dtype = npy.read_array_header_1_0(header)
        array = np.frombuffer(
            content, dtype, int(np.prod(shape)), offset + header.tell()
        ).reshape(shape)
        offset += header.tell() + array.nbytes + -array.nbytes % _ALIGNMENT
        yield array
