"""Predefined queries that filter, map and join rows from a directory of exported tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakeward.entities import CHILD, PARENT
from lakeward.functions.times import DEFAULT_ZONE, to_wall_time
from lakeward.operators import mapping
from lakeward.operators.families import as_foreign_key
from lakeward.operators.joins import filter_by_keys, skew_join, union_all
from lakeward.plans.ranges import TimeRange
from lakeward.session import materialize_for_size_stats
from lakeward.sources.dataset import HISTORY, PURGE_RANGE, Dataset

CLOSED_DAY = "2023-11-08"
FINISHED_STATUSES = ("success", "failed", "cancelled")
ZONED_RANGE = TimeRange(datetime(2023, 11, 5), datetime(2023, 11, 25))
ZONES = (DEFAULT_ZONE, "America/New_York")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each parent's key and creation time, the only columns needed to plan a run."""
    return (
        Dataset(spark, data_dir).read("src_workflow").select(PARENT.key, "create_time")
    )


def map_to_lake_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid parents mapped to the lake schema."""
    valid_df = (
        Dataset(spark, data_dir)
        .read("src_workflow")
        .filter(~mapping.is_invalid(PARENT))
    )
    return mapping.to_lake(PARENT, valid_df, DEFAULT_ZONE)


def require_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid children with their key and creation time marked non-nullable."""
    valid_df = (
        Dataset(spark, data_dir).read("src_result").filter(~mapping.is_invalid(CHILD))
    )
    return mapping.require_not_null(valid_df, CHILD.required)


def time_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parents created in a half-open time range."""
    return Dataset(spark, data_dir).read("src_workflow").filter(HISTORY.holds())


def zoned_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived children created in a local time range, with local timestamps, for each of two time zones."""
    archived_df = Dataset(spark, data_dir).read("lake_results")
    return union_all(
        archived_df.filter(ZONED_RANGE.holds_instant(zone)).select(
            lit(zone).alias("zone"),
            CHILD.key,
            "create_time",
            *(
                to_wall_time(col(name), zone).alias(f"local_{name}")
                for name in CHILD.time_columns
            ),
        )
        for zone in ZONES
    )


def closed_day_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parents created from a date, given as a string, through 23:59:59 the next day."""
    return (
        Dataset(spark, data_dir)
        .read("src_workflow")
        .filter(TimeRange.closed_days(CLOSED_DAY).holds())
    )


def closed_day_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the children of parents created from a date, given as a string, through 23:59:59 the next day."""
    return (
        Dataset(spark, data_dir)
        .source.rows_in(CHILD, TimeRange.closed_days(CLOSED_DAY))
        .select(CHILD.columns)
    )


def key_in_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finished parents by filtering on a literal list of statuses."""
    return filter_by_keys(
        Dataset(spark, data_dir).read("src_workflow"),
        "workflow_status",
        FINISHED_STATUSES,
    )


def children_in_parent_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the children whose parent was created in a time range, with the parent's ``archive_day``."""
    return (
        Dataset(spark, data_dir)
        .source.rows_in(CHILD, HISTORY)
        .select(*CHILD.columns, "archive_day")
    )


def children_by_parent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each child of the requested parent keys once."""
    dataset = Dataset(spark, data_dir)
    keys = dataset.read("requested_keys").select(PARENT.key)
    return filter_by_keys(
        dataset.read("src_result"), CHILD.family_key, keys, spread=CHILD.key
    )


def rows_surviving_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the children that would remain after purging a time range, including orphans."""
    dataset = Dataset(spark, data_dir)
    expired_keys = materialize_for_size_stats(
        as_foreign_key(
            dataset.read("src_workflow").filter(PURGE_RANGE.holds()).select(PARENT.key)
        )
    )
    return skew_join(
        dataset.read("src_result"),
        expired_keys,
        CHILD.family_key,
        "left_anti",
        CHILD.key,
    ).select(CHILD.columns)
