"""Running sums, row numbers and lag/lead values over groups of any size.

A plain window function sorts a whole group in one task. Here large groups are range-partitioned into
blocks of roughly equal size and the window runs within each block. Sum offsets and boundary values are
shared between blocks through a broadcast table with one row per block, at most about ``2 * MAX_BLOCKS`` rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    get,
    ifnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from lakeward.functions.values import all_of, array_literal, search_sorted
from lakeward.session import shuffle_partitions

BLOCKS_PER_PARTITION = 4
MAX_BLOCKS = 20_000
SAMPLES_PER_BLOCK = 20


def with_ordered_window_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    *,
    sums: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add running sum, lag and lead columns per group. Each mapping goes from output name to input column.

    ``sums`` include the current row. ``previous`` (lag) and ``following`` (lead) read the adjacent row and
    are null at the group's boundaries. ``order_cols`` must be unique within a group, and the first must be a
    non-null string or integer column. ``df`` is read several times, so materialize it if it is expensive to
    compute. Passing ``row_count`` saves one of those reads; it only affects the block size.
    """
    sums, previous, following = sums or {}, previous or {}, following or {}
    blocks_df = _assign_range_blocks(
        df, group_cols, order_cols[0], df.count() if row_count is None else row_count
    )
    block_cols = [*group_cols, "_block"]

    sort_key = struct(*order_cols)
    cross_block_window = Window.partitionBy("_cut_group", *group_cols).orderBy("_block")
    carryover_df = (
        blocks_df.filter("_cut_group IS NOT NULL")
        .groupBy("_cut_group", *block_cols)
        .agg(
            *(F.sum(column).alias(name) for name, column in sums.items()),
            *(
                max_by(column, sort_key).alias(name)
                for name, column in previous.items()
            ),
            *(
                min_by(column, sort_key).alias(name)
                for name, column in following.items()
            ),
        )
        .select(
            *block_cols,
            *(F.sum(name).over(cross_block_window) - col(name) for name in sums),
            *(lag(name).over(cross_block_window) for name in previous),
            *(lead(name).over(cross_block_window) for name in following),
        )
        .toDF(
            *(
                f"_carried_{name}"
                for name in (*block_cols, *sums, *previous, *following)
            )
        )
    )

    block_window = Window.partitionBy(*block_cols).orderBy(*order_cols)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    new_cols = {
        name: F.sum(column).over(running_window) + ifnull(f"_carried_{name}", lit(0))
        for name, column in sums.items()
    }
    for offset_fn, column_map in ((lag, previous), (lead, following)):
        is_boundary = offset_fn(order_cols[0]).over(block_window).isNull()
        for name, column in column_map.items():
            new_cols[name] = when(is_boundary, col(f"_carried_{name}")).otherwise(
                offset_fn(column).over(block_window)
            )
    same_block = all_of(
        col(name).eqNullSafe(col(f"_carried_{name}")) for name in block_cols
    )
    joined_df = blocks_df.join(broadcast(carryover_df), same_block, "left")
    return joined_df.select(
        *df.columns, *(expr.alias(name) for name, expr in new_cols.items())
    )


def with_row_numbers(
    df: DataFrame, group_cols: Sequence[str], key: str, row_count: int | None = None
) -> DataFrame:
    """Add ``row_no``, the zero-based row number within each group, ordered by the unique ``key``."""
    ones_df = df.withColumn("_one", lit(1))
    numbered_df = with_ordered_window_columns(
        ones_df, group_cols, [key], sums={"row_no": "_one"}, row_count=row_count
    )
    return numbered_df.withColumn("row_no", col("row_no") - 1).drop("_one")


def _assign_range_blocks(
    df: DataFrame, group_cols: Sequence[str], order_col: str, row_count: int
) -> DataFrame:
    """Add ``_block``, which increases with ``order_col``, and ``_cut_group``, an index set only for split groups.

    The split points come from a bounded sample and are embedded in the plan as literals, so a retried
    task assigns every row to the same block.
    """
    group_hash = xxhash64(lit(0), *group_cols)
    num_blocks = min(
        MAX_BLOCKS, BLOCKS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    )
    fraction = min(1.0, num_blocks * SAMPLES_PER_BLOCK / max(row_count, 1))
    samples = defaultdict(list)
    for hash_value, value in sorted(
        df.select(group_hash, order_col).sample(fraction=fraction, seed=0).collect()
    ):
        samples[hash_value].append(value)
    splits = {
        hash_value: values[SAMPLES_PER_BLOCK::SAMPLES_PER_BLOCK]
        for hash_value, values in samples.items()
        if len(values) > SAMPLES_PER_BLOCK
    }
    if not splits:
        return df.withColumns({"_cut_group": lit(None).cast("int"), "_block": lit(0)})

    is_split = group_hash.isin(list(splits))
    group_index = when(
        is_split,
        array_position(array_literal(list(splits), "array<bigint>"), group_hash).cast(
            "int"
        )
        - 1,
    )
    group_splits = get(
        array_literal(
            list(splits.values()), f"array<array<{dict(df.dtypes)[order_col]}>>"
        ),
        col("_cut_group"),
    )
    block_index = search_sorted(
        col(order_col), group_splits, most=max(map(len, splits.values()))
    )
    return df.withColumn("_cut_group", group_index).withColumn(
        "_block", when(col("_cut_group").isNull(), 0).otherwise(block_index)
    )
