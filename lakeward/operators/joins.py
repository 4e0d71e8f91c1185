"""Joins and key filters that tolerate hot keys."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from lakeward.operators.bloom import compute_num_blocks, build_filter, probe_filter
from lakeward.session import (
    is_broadcastable,
    materialize,
    materialize_for_size_stats,
    shuffle_partitions,
)

HOT_KEY_SAMPLE = 0.01
MIN_SAMPLED_ROWS = 8
MAX_HOT_KEYS = 512
PIECES_PER_PARTITION = 4
MAX_FILTERED_KEYS = 50_000_000
UNSIFTED_ROWS_PER_KEY = 3


def force_shuffle_join(side: DataFrame) -> DataFrame:
    """Add a sort-merge hint to one side of a join so that neither side is broadcast.

    Spark estimates size from compressed files, so a million keys can fall under the broadcast threshold.
    A job that joins many batches would then send all its keys through the driver.
    """
    return side.hint("merge")


def skew_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    spread: str | None = None,
    broadcast: bool = True,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that tolerates any key skew in ``fact_df``.

    If either side is under the broadcast threshold, no key can overload a task. Otherwise hot keys are
    detected from a sample, their fact rows are salted across tasks, and only their lookup rows are
    replicated. Sampling affects only the partitioning, so the result is the same as a plain join.

    ``spread`` names the column hashed for the salt, which should vary within a key. If it is omitted, e.g.
    for a table of exact duplicates, the salt uses the input partition ID, which is stable across task retries.
    With ``broadcast=False``, even a small ``lookup_df`` is shuffled (see :func:`force_shuffle_join`).
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join can't be of type {how!r}")
    join_keys = [on] if isinstance(on, str) else list(on)
    fanouts = (
        {}
        if (broadcast and is_broadcastable(lookup_df)) or is_broadcastable(fact_df)
        else _hot_key_fanouts(fact_df, join_keys)
    )
    lookup_df = lookup_df if broadcast else force_shuffle_join(lookup_df)
    if not fanouts:
        return fact_df.join(lookup_df, join_keys, how)

    fanout = _lookup_fanout(xxhash64(*join_keys), fanouts)
    salt_source = F.hash(spread) if spread else spark_partition_id()
    salted_df = fact_df.withColumn("_salt", pmod(salt_source, fanout))
    replicated_df = lookup_df.withColumn("_salt", explode(sequence(lit(0), fanout - 1)))
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def flag_existing_keys(
    rows: DataFrame, table: DataFrame, key: str, flag_col: str, broadcast: bool = True
) -> DataFrame:
    """Add a boolean column named by ``flag_col`` indicating whether the row's key exists in ``table``.

    ``key`` must be unique in ``rows``; keys in ``table`` are deduplicated before the shuffle. With
    ``broadcast=False``, no keys are collected to the driver.
    """
    existing_keys = (
        narrow_to(table, rows, key).select(key).distinct()
        if broadcast
        else _intersect_keys(table, rows, key)
    )
    return rows.join(
        existing_keys.withColumn(flag_col, lit(True)), key, "left"
    ).withColumn(flag_col, col(flag_col).isNotNull())


def narrow_to(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Prefilter ``table`` to the keys in ``rows`` during the scan, before any shuffle. Non-matching rows may remain.

    A job on one day's rows therefore shuffles only about one day of the table, however much history it holds.
    """
    if is_broadcastable(table):
        return table
    keys = materialize_for_size_stats(rows.select(key))
    return (
        table.join(keys, key, "left_semi").select(table.columns)
        if is_broadcastable(keys)
        else bloom_prefilter(table, key, keys)
    )


def sift(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Prefilter ``table`` like :func:`narrow_to`, but broadcast only a Bloom filter, never the keys themselves.

    Use this before a join hinted with :func:`force_shuffle_join`. The filter is built only if it would drop
    most of ``table``. That check counts both inputs, so they should be materialized.
    """
    if (
        is_broadcastable(table)
        or (num_keys := rows.count()) > MAX_FILTERED_KEYS
        or table.count() <= UNSIFTED_ROWS_PER_KEY * num_keys
    ):
        return table
    num_blocks = compute_num_blocks(num_keys)
    probed_df = probe_filter(
        table, key, F.broadcast(build_filter(rows, key, num_blocks)), num_blocks
    )
    return probed_df.filter("maybe_held").drop("maybe_held")


def filter_by_keys(
    rows: DataFrame,
    column: str,
    keys: DataFrame | Iterable[str],
    spread: str | None = None,
) -> DataFrame:
    """Return the rows whose ``column`` is in ``keys``, a list or single-column DataFrame. Nulls never match.

    A list of any length is also pushed down to the scan as a predicate. The join is still needed, because a
    database evaluating the predicate may ignore case or trailing spaces.
    """
    if not isinstance(keys, DataFrame):
        keys = sorted({key for key in keys if key is not None})
        rows = rows.filter(col(column).isin(keys))
    keys = to_keys_df(rows.sparkSession, column, keys)
    return skew_join(
        bloom_prefilter(rows, column, keys),
        keys.distinct(),
        column,
        "left_semi",
        spread,
    ).select(rows.columns)


def to_keys_df(
    spark: SparkSession, column: str, keys: DataFrame | Iterable[str]
) -> DataFrame:
    """Convert a list or single-column DataFrame of keys to a DataFrame with the given ``column`` name."""
    if isinstance(keys, DataFrame):
        return keys.toDF(column)
    return spark.createDataFrame(pa.table({column: pa.array(list(keys), pa.string())}))


def bloom_prefilter(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Drop nearly all rows whose ``column`` has no match in ``keys``, so a later join doesn't shuffle them.

    Applies when the keys are too large to broadcast but their Bloom filter, at about two bytes per key, is
    not. The limit is ``MAX_FILTERED_KEYS`` rows in ``keys``. In all other cases the rows are returned
    unchanged. ``keys`` is read several times.
    """
    probed_df = _try_bloom_probe(rows, column, keys)
    return (
        rows if probed_df is None else probed_df.filter("maybe_held").drop("maybe_held")
    )


def exclude_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join ``rows`` on all columns of ``keys``. Rows ruled out as in :func:`bloom_prefilter` skip the shuffle."""
    probed_df = _try_bloom_probe(rows, keys.columns[0], keys)
    candidates_df = rows if probed_df is None else probed_df.filter("maybe_held")
    unmatched_df = skew_join(
        candidates_df, keys.distinct(), keys.columns, "left_anti"
    ).select(rows.columns)
    return (
        unmatched_df
        if probed_df is None
        else unmatched_df.union(probed_df.filter("NOT maybe_held").select(rows.columns))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _intersect_keys(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys present in both inputs, hinted with :func:`force_shuffle_join`.

    If there are none, return an empty relation so that a downstream join shuffles nothing.
    """
    common_keys = sift(table.select(key), rows, key).join(
        force_shuffle_join(rows.select(key)), key, "left_semi"
    )
    common_keys = materialize(common_keys.distinct())
    return (
        common_keys.limit(0)
        if common_keys.isEmpty()
        else force_shuffle_join(common_keys)
    )


def _try_bloom_probe(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame | None:
    """Add ``maybe_held`` from a broadcast Bloom filter of ``keys``, or return None if it is unneeded or too large."""
    if (
        is_broadcastable(keys)
        or is_broadcastable(rows)
        or (num_keys := keys.count()) > MAX_FILTERED_KEYS
    ):
        return None
    num_blocks = compute_num_blocks(num_keys)
    return probe_filter(
        rows,
        column,
        F.broadcast(materialize(build_filter(keys, column, num_blocks))),
        num_blocks,
    )


def _hot_key_fanouts(fact_df: DataFrame, keys: list[str]) -> dict[int, int]:
    """Map each hot key's hash to its number of salt buckets.

    Any key outside the top ``MAX_HOT_KEYS`` has under 0.2% of the rows and is left to adaptive query execution.
    """
    sample_df = fact_df.select(xxhash64(*keys).alias("key")).sample(
        fraction=HOT_KEY_SAMPLE, seed=0
    )
    counts = sample_df.rollup("key").count().filter(col("count") >= MIN_SAMPLED_ROWS)
    top_counts = dict(
        counts.orderBy(desc("count"), "key").limit(MAX_HOT_KEYS + 1).collect()
    )
    total = top_counts.pop(None, 0)
    num_buckets = PIECES_PER_PARTITION * shuffle_partitions(fact_df.sparkSession)
    return {
        key: math.ceil(num_buckets * count / total)
        for key, count in top_counts.items()
        if num_buckets * count > total
    }


def _lookup_fanout(key_hash: Column, fanouts: dict[int, int]) -> Column:
    fanout_map = expr(
        "map({})".format(
            ", ".join(f"{key}L, {fanout}" for key, fanout in fanouts.items())
        )
    )
    return when(key_hash.isin(list(fanouts)), fanout_map[key_hash]).otherwise(1)
