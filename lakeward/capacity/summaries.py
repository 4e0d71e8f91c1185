"""Persisted sketches and Bloom filters of the lake's keys, used to answer queries without rescanning the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from lakeward.entities import BIGINT, DATE, TEXT, Entity, schema_of
from lakeward.functions.times import DEFAULT_ZONE, local_day
from lakeward.operators.bloom import (
    WORD_COLUMNS,
    compute_num_blocks,
    build_filter,
    probe_filter,
)
from lakeward.plans.ranges import TimeRange
from lakeward.sources.table import Table

# 2**15 HyperLogLog registers give a standard error of about 0.6%.
SKETCH_BITS = 15

KEY_SKETCH_SCHEMA = schema_of(
    entity=TEXT, day=DATE, lake_rows=BIGINT, sketch=BinaryType()
)
KEY_FILTER_SCHEMA = schema_of(
    entity=TEXT, blocks=BIGINT, block=BIGINT, **dict.fromkeys(WORD_COLUMNS, BIGINT)
)


def sketch_daily_keys(
    entity: Entity, lake_df: DataFrame, sketches: Table, time_zone: str = DEFAULT_ZONE
) -> None:
    """Write the row count and a mergeable HyperLogLog key sketch for each day present in ``lake_df``."""
    # Hash the keys first because the sketch ignores empty strings.
    daily_sketches = lake_df.groupBy(
        lit(entity.name).alias("entity"),
        local_day(col("create_time"), time_zone).alias("day"),
    ).agg(
        count("*").alias("lake_rows"),
        hll_sketch_agg(xxhash64(entity.key), SKETCH_BITS).alias("sketch"),
    )
    sketches.replace(daily_sketches, on=["entity", "day"])


def estimate_distinct_keys_per_day(sketches: Table) -> DataFrame:
    return (
        sketches.read()
        .withColumn("approx_keys", hll_sketch_estimate("sketch"))
        .drop("sketch")
    )


def estimate_distinct_keys_in_range(
    sketches: Table, time_range: TimeRange
) -> DataFrame:
    """Return row counts and estimated distinct keys per entity over a date range, using only the stored sketches."""
    daily_sketches = sketches.read().filter(time_range.touches_day("day"))
    return daily_sketches.groupBy("entity").agg(
        F.sum("lake_rows").alias("lake_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_keys"),
    )


def build_bloom_filter(entity: Entity, lake_df: DataFrame, filter_table: Table) -> None:
    """Write a Bloom filter of the lake's keys (under two bytes per key), replacing the entity's previous filter."""
    num_blocks = compute_num_blocks(
        lake_df.agg(approx_count_distinct(entity.key)).first()[0]
    )
    metadata_cols = {
        "entity": lit(entity.name),
        "blocks": lit(num_blocks).cast("bigint"),
    }
    filter_table.replace(
        build_filter(lake_df, entity.key, num_blocks).withColumns(metadata_cols),
        on=["entity"],
    )


def find_definitely_missing_rows(
    entity: Entity, df: DataFrame, filter_table: Table
) -> DataFrame:
    """Return rows whose key is definitely not in the Bloom filter. False positives can hide a few missing rows."""
    filter_df = filter_table.read().filter(col("entity") == entity.name)
    first_block = filter_df.select("blocks").first()
    if first_block is None:
        return df
    return (
        probe_filter(df, entity.key, filter_df, first_block.blocks)
        .filter("NOT maybe_held")
        .drop("maybe_held")
    )
