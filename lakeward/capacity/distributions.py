"""Approximate load and latency distributions, computed with single-pass sketches instead of sorts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    spark_partition_id,
    unix_micros,
    when,
)

from lakeward.entities import CHILD, PARENT
from lakeward.functions.times import (
    DEFAULT_ZONE,
    from_wall_micros,
    local_day,
    to_wall_micros,
)
from lakeward.operators.families import join_children_to_parents
from lakeward.plans.ranges import TimeRange

# A KLL sketch of this size has a normalized rank error of about 0.01%.
SKETCH_SIZE = 32_768
MERGE_FANOUT = 64


def quantiles(
    df: DataFrame, group_cols: Sequence[str], probabilities: Mapping[int, float]
) -> DataFrame:
    """Compute approximate quantiles of the integer ``value`` column for each group.

    ``probabilities`` maps labels to quantile probabilities. Each output row has the group columns, the
    ``label``, the exact non-null count in ``rows``, and a quantile ``value`` that occurs in the group.

    Sketches are merged in two stages so that no single task merges every sketch of a large table.
    """
    partial_sketches = (
        df.filter("value IS NOT NULL")
        .withColumn("_share", spark_partition_id() % MERGE_FANOUT)
        .groupBy(*group_cols, "_share")
        .agg(
            count("*").alias("rows"),
            kll_sketch_agg_bigint("value", SKETCH_SIZE).alias("sketch"),
        )
    )
    merged_sketches = partial_sketches.groupBy(*group_cols).agg(
        F.sum("rows").alias("rows"),
        kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"),
    )
    quantile_values = kll_sketch_get_quantile_bigint(
        "sketch", lit(list(probabilities.values()))
    )
    quantiles_by_label = when(
        col("rows") > 0, map_from_arrays(lit(list(probabilities)), quantile_values)
    )
    return merged_sketches.select(
        *group_cols, "rows", explode(quantiles_by_label).alias("label", "value")
    ).select(*group_cols, "label", "rows", "value")


def compute_balanced_boundaries(
    parents: DataFrame, children: DataFrame, time_range: TimeRange, num_workers: int
) -> DataFrame:
    """Return timestamps that split the range into ``num_workers`` slices, balanced by parent plus child row count."""
    creation_times = _family_rows(parents.filter(time_range.holds()), children).select(
        col("created").alias("value")
    )
    boundaries = quantiles(
        creation_times, [], {i: i / num_workers for i in range(1, num_workers)}
    )
    return boundaries.select(
        col("label").alias("cut_no"),
        from_wall_micros(col("value")).alias("cut_time"),
        col("rows").alias("total_rows"),
    )


def compute_settle_time_quantiles(
    parents: DataFrame, children: DataFrame, permilles: Sequence[int]
) -> DataFrame:
    """Compute per-entity quantiles of the delay between parent creation and each row's last update."""
    delay = to_wall_micros(col("update_time")) - col("created")
    delays = _family_rows(parents, children).select("entity", delay.alias("value"))
    delay_quantiles = quantiles(delays, ["entity"], _permilles_to_fractions(permilles))
    return delay_quantiles.toDF("entity", "permille", "measured_rows", "delay_micros")


def compute_capture_lag_quantiles(
    changes: DataFrame, permilles: Sequence[int], time_zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compute daily quantiles of commit-to-capture lag, deduplicating redelivered changes."""
    lag = unix_micros("captured_at") - unix_micros("committed_at")
    lags = changes.select(
        "seq",
        local_day(col("committed_at"), time_zone).alias("day"),
        lag.alias("value"),
    ).distinct()
    return quantiles(lags, ["day"], _permilles_to_fractions(permilles)).toDF(
        "day", "permille", "changes", "lag_micros"
    )


def find_heavy_hitters(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return values that make up at least ``min_support`` of the non-null rows, with their counts in ``rows``.

    The first pass finds candidates using ``2 / min_support`` counters per task. The second counts only those
    candidates, so the long tail of infrequent values is never shuffled.
    """
    values = df.select(column).dropna()
    candidates = values.freqItems([column], min_support / 2).first()[0]
    counts = values.groupBy(
        when(col(column).isin(candidates), col(column)).alias(column)
    ).count()
    total = counts.agg(F.sum("count")).scalar()
    return (
        counts.dropna().filter(col("count") >= total * min_support).toDF(column, "rows")
    )


def _family_rows(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Union parents and their children as ``entity``, ``update_time`` and the parent's creation time in microseconds."""
    parents = parents.select(
        PARENT.key, "update_time", to_wall_micros(col("create_time")).alias("created")
    )
    child_rows = join_children_to_parents(
        children.select(CHILD.key, CHILD.family_key, "update_time"), parents, "created"
    )
    parent_rows, child_rows = (
        df.select(lit(entity.name).alias("entity"), "update_time", "created")
        for entity, df in ((PARENT, parents), (CHILD, child_rows))
    )
    return parent_rows.unionByName(child_rows)


def _permilles_to_fractions(permilles: Sequence[int]) -> dict[int, float]:
    return {permille: permille / 1000 for permille in permilles}
