"""Count n-grams of every order in Spark, highest first, and write them as ``hash_arrays`` tables.

Every shuffle is keyed on the full n-gram and preceded by map-side aggregation. This avoids skew: even a word or
phrase that makes up a third of the corpus produces only one entry per text slice. Entries are shuffled as compressed
columnar blocks at about four bytes per entry, a tenth of the size of a Spark row.

The highest-order table stores each n-gram's count. As a task writes its shard, it emits two updates for the next
lower order: a *continuation* for each n-gram's suffix and a *successor* for its prefix. Lower-order tables store
five columns: the continuation count (distinct words preceding the n-gram), the total count of its successors, and
the number of successors with a count of one, two, and more than two.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from lakeward.llm.arrays import downcast_unsigned, run_offsets
from lakeward.llm.hash_arrays import group_by_shard, assign_shards, write_shard
from lakeward.llm.tasks import Columns, map_batches, map_shards, text_slices
from lakeward.llm.words import row_hashes

LOWER_ORDER_COLUMNS = 5

_BLOCK_SCHEMA = "shard int, block binary"


def table_folder(prefix: str, order: int) -> str:
    """Return the table directory for an n-gram order. Order 0 is the vocabulary."""
    return f"{prefix}-{order}-grams" if order else f"{prefix}-words"


def count_slices(
    texts: DataFrame,
    extract_keys: Callable[[pa.Array], Sequence[np.ndarray]],
    n_shards: int,
    slice_bytes: int,
) -> DataFrame:
    """Count the keys from ``extract_keys`` in each slice of ``text``, emitting one block per slice and shard."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows in text_slices(batch["text"], slice_bytes):
                keys = extract_keys(batch["text"][rows])
                _, keys, counts = _sum_by_key(keys, [np.ones(len(keys[0]), np.uint8)])
                yield _pack(keys, counts, n_shards)

    return map_batches(texts, count_partition, _BLOCK_SCHEMA)


def write_words(
    counts_df: DataFrame, prefix: str, n_shards: int, first_id: int
) -> DataFrame:
    """Write the vocabulary (word hash to count and id) and return the ``words`` and ``tokens`` totals per shard.

    Ids are assigned by descending frequency within each shard. This gives frequent words small ids without a global
    sort, and n-grams of small ids compress well.
    """

    def write_vocab_shard(shard: int, blocks: pa.Table) -> Columns:
        hashes, _, (counts,) = _sum_by_key(*_unpack(blocks, shard, n_shards, 1, 1))
        ids = np.empty(len(counts), np.int64)
        ids[np.argsort(counts, kind="stable")[::-1]] = (
            first_id + shard + n_shards * np.arange(len(counts))
        )
        write_shard(
            f"{table_folder(prefix, 0)}/{shard}", hashes, [counts, ids], np.uint64
        )
        return {"words": [len(counts)], "tokens": [int(counts.sum())]}

    return map_shards(counts_df, n_shards, write_vocab_shard, "words long, tokens long")


def write_ngrams(counts_df: DataFrame, prefix: str, n_shards: int, order: int) -> None:
    """Write the tables for all orders from the highest-order counts. A retried task rewrites the same shard."""
    for n in range(order, 0, -1):
        n_values = 1 if n == order else LOWER_ORDER_COLUMNS
        counts_df = map_shards(
            counts_df,
            n_shards,
            _order_writer(prefix, n_shards, n, n_values),
            _BLOCK_SCHEMA,
        )
    counts_df.write.format("noop").mode("append").save()


def _order_writer(
    prefix: str, n_shards: int, order: int, n_values: int
) -> Callable[[int, pa.Table], Columns]:
    def write_ngram_shard(shard: int, blocks: pa.Table) -> Columns:
        hashes, keys, values = _sum_by_key(
            *_unpack(blocks, shard, n_shards, order, n_values)
        )
        write_shard(f"{table_folder(prefix, order)}/{shard}", hashes, values, np.uint32)
        if order == 1:
            return {"shard": [], "block": []}

        is_observed = values[0] > 0
        keys, counts = [column[is_observed] for column in keys], values[0][is_observed]
        zeros = np.zeros(len(counts), np.uint8)
        lower_order_keys = [np.concatenate(pair) for pair in zip(keys[1:], keys[:-1])]
        successor_stats = [
            np.concatenate([zeros, stat])
            for stat in (counts, counts == 1, counts == 2, counts > 2)
        ]
        _, lower_order_keys, sums = _sum_by_key(
            lower_order_keys, [np.concatenate([zeros + 1, zeros]), *successor_stats]
        )
        return _pack(lower_order_keys, sums, n_shards)

    return write_ngram_shard


def _sum_by_key(
    keys: Sequence[np.ndarray], values: Sequence[np.ndarray]
) -> tuple[np.ndarray, list, list]:
    """Group by ``keys`` and return the key hashes, the distinct keys and the per-key sums of ``values``."""
    hashes = row_hashes(keys)
    sort_order = np.argsort(hashes)
    group_starts = run_offsets(hashes[sort_order])[:-1]
    first_rows = sort_order[group_starts]
    sums = [
        downcast_unsigned(
            np.add.reduceat(column[sort_order], group_starts, dtype=np.int64)
        )
        for column in values
    ]
    return hashes[first_rows], [column[first_rows] for column in keys], sums


def _pack(keys: list[np.ndarray], values: list[np.ndarray], n_shards: int) -> Columns:
    """Serialize one block per shard, splitting each column into separately compressed byte planes.

    The last key column is stored divided by ``n_shards``, since the remainder can be recovered from the shard id.
    The first key column is sorted and delta-encoded.
    """
    columns = [
        downcast_unsigned(column)
        for column in (*keys[:-1], keys[-1] // np.uint64(n_shards), *values)
    ]
    sort_order = np.argsort(columns[0])
    columns = [column[sort_order] for column in columns]
    compressor = zstandard.ZstdCompressor(level=1)
    packed = {"shard": [], "block": []}
    for shard, rows in group_by_shard(assign_shards(keys, n_shards)[sort_order]):
        shard_columns = [column[rows] for column in columns]
        shard_columns[0][1:] -= shard_columns[0][:-1].copy()
        stream = compressor.compressobj(
            sum(shard_column.nbytes for shard_column in shard_columns)
        )
        chunks = [bytes(shard_column.itemsize for shard_column in shard_columns)]
        for shard_column in shard_columns:
            for plane in shard_column[:, None].view(np.uint8).T:
                chunks += [
                    stream.compress(plane.tobytes()),
                    stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
                ]
        packed["shard"].append(shard)
        packed["block"].append(b"".join([*chunks, stream.flush()]))
    return packed


def _unpack(
    blocks: pa.Table, shard: int, n_shards: int, n_keys: int, n_values: int
) -> tuple[list, list]:
    decompressor = zstandard.ZstdDecompressor()
    columns = [[np.empty(0, np.uint8)] for _ in range(n_keys + n_values)]
    for block in blocks["block"].to_pylist():
        item_sizes = block[: len(columns)]
        payload = decompressor.decompress(block[len(columns) :])
        planes = np.frombuffer(payload, np.uint8).reshape(sum(item_sizes), -1)
        for chunks, item_size in zip(columns, item_sizes):
            chunks.append(
                np.ascontiguousarray(planes[:item_size].T)
                .view(f"<u{item_size}")
                .ravel()
            )
            planes = planes[item_size:]
        columns[0][-1] = np.cumsum(columns[0][-1], dtype=columns[0][-1].dtype)
    columns = [np.concatenate(chunks) for chunks in columns]
    *leading_keys, quotients = columns[:n_keys]
    shard_offsets = assign_shards([*leading_keys, np.zeros_like(quotients)], n_shards)
    remainders = ((shard - np.arange(n_shards)) % n_shards).astype(np.uint64)[
        shard_offsets
    ]
    return [
        *leading_keys,
        downcast_unsigned(quotients * np.uint64(n_shards) + remainders),
    ], columns[n_keys:]
