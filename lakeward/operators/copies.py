"""Reduce multiple versions or duplicates of a key to one row.

These use aggregations rather than window functions, so rows are partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct

from lakeward.operators.joins import narrow_to, force_shuffle_join, sift


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` values for each key."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_df = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), struct(*order_cols)).alias("_row")
    )
    return latest_df.select(*key_cols, "_row.*").select(df.columns)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the most recently updated row per key. Ties go to the greatest values in column order, nulls lowest."""
    order_cols = [
        "update_time",
        *(name for name in df.columns if name not in (key, "update_time")),
    ]
    return (
        df.groupBy(key)
        .agg(F.max(struct(*order_cols)).alias("_row"))
        .select(key, "_row.*")
        .select(df.columns)
    )


def with_lake_copy_counts(
    df: DataFrame,
    lake_df: DataFrame,
    key: str,
    broadcast: bool = True,
    **aggregations: Column,
) -> DataFrame:
    """Add ``lake_copies``, the number of lake rows with the same key, and any named aggregations of those rows.

    ``key`` must be unique in ``df``. With ``broadcast=False``, no keys are collected to the driver.
    """
    lake_by_key = (narrow_to if broadcast else sift)(lake_df, df, key).groupBy(key)
    lake_stats = lake_by_key.agg(
        count("*").alias("lake_copies"),
        *(expr.alias(name) for name, expr in aggregations.items()),
    )
    return df.join(
        lake_stats if broadcast else force_shuffle_join(lake_stats), key, "left"
    ).fillna(0, ["lake_copies"])
