"""A blocked Bloom filter stored as a DataFrame with one row per block.

It is built by aggregation and probed by a join, so it never has to fit on one machine. See Putze, Sanders
and Singler, "Cache-, hash- and space-efficient Bloom filters" (WEA 2007).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from lakeward.functions.values import all_of

# Eight 64-bit words per 40 keys gives 12.8 bits per key and a false positive rate of about 0.4%.
WORD_COLUMNS = [f"word_{i}" for i in range(8)]
KEYS_PER_BLOCK = 40


def compute_num_blocks(num_keys: int) -> int:
    """Return the number of blocks needed for ``num_keys`` distinct keys."""
    return num_keys // KEYS_PER_BLOCK + 1


def build_filter(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    """Build a Bloom filter of the keys in ``df``, with ``block`` and ``WORD_COLUMNS`` for each non-empty block."""
    by_block = _with_hash_columns(df.select(key), key, num_blocks).groupBy(
        col("_block_no").alias("block")
    )
    return by_block.agg(
        *(bit_or(_bit_mask(i)).alias(word) for i, word in enumerate(WORD_COLUMNS))
    )


def probe_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, num_blocks: int
) -> DataFrame:
    """Add ``maybe_held``, which is true for every key in the filter and for a few false positives."""
    blocks_df = bloom_filter.select(
        col("block").alias("_block_no"), struct(*WORD_COLUMNS).alias("_words")
    )
    probed_df = _with_hash_columns(df, key, num_blocks).join(
        blocks_df, "_block_no", "left"
    )
    all_bits_set = all_of(
        col("_words")[word].bitwiseAND(_bit_mask(i)) != 0
        for i, word in enumerate(WORD_COLUMNS)
    )
    return probed_df.select(
        *df.columns, all_bits_set.eqNullSafe(True).alias("maybe_held")
    )


def _with_hash_columns(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    return df.withColumns(
        {
            "_block_no": pmod(xxhash64(key), lit(num_blocks)),
            "_bits": xxhash64(lit(1), key),
        }
    )


def _bit_mask(word_index: int) -> Column:
    """Return a key's single-bit mask for one word of its block, derived from six bits of its hash."""
    position = shiftright("_bits", 6 * word_index).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), position)
