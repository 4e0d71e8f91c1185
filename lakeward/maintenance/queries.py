"""Predefined queries that run the maintenance jobs on writable clones of a directory of exported tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.entities import CHILD, PARENT
from lakeward.maintenance.layout import (
    compute_partition_sizes,
    partition_by_archive_day,
    refresh_parent_days,
)
from lakeward.maintenance.mending import (
    WATERMARK_SCHEMA,
    deduplicate,
    upsert_updated_parents,
    repair,
)
from lakeward.operators.copies import with_lake_copy_counts
from lakeward.operators.joins import skew_join
from lakeward.plans.ranges import TimeRange
from lakeward.sources.dataset import HISTORY, Dataset

ARCHIVED_UNTIL = datetime(2023, 11, 10)


def lake_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the child archive and return it with each key's original row count in ``copies``."""
    lake = Dataset(spark, data_dir).lake.children
    duplicate_keys = deduplicate(CHILD, lake)
    return lake.read().join(duplicate_keys, CHILD.key, "left").fillna(1, ["copies"])


def lake_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the child archive from the source and return it with the action taken for each row."""
    dataset = Dataset(spark, data_dir)
    actions = repair(
        CHILD,
        dataset.source,
        dataset.lake.children,
        TimeRange(HISTORY.start, ARCHIVED_UNTIL),
    )
    return skew_join(dataset.lake.children.read(), actions, CHILD.key, "left").fillna(
        "untouched", ["action"]
    )


def lake_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the parents updated since the last run and return each one's action and resulting lake state."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.lake.parents
    watermarks = dataset.new_table("marks", WATERMARK_SCHEMA)
    actions = upsert_updated_parents(
        dataset.source.parents,
        lake,
        dataset.quarantine.parents,
        watermarks,
        since=ARCHIVED_UNTIL,
    )
    return with_lake_copy_counts(
        actions, lake.read(), PARENT.key, lake_update_time=F.max("update_time")
    )


def lake_refresh_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the parent archive from the source and report whether each daily partition could be overwritten."""
    dataset = Dataset(spark, data_dir)
    partition_by_archive_day(PARENT, dataset.lake, dataset.empty_lake.parents)
    return refresh_parent_days(dataset.source.parents, dataset.empty_lake.parents)


def lake_partition_by_parent_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the child archive by the parent's archive day and return the size of each partition."""
    dataset = Dataset(spark, data_dir)
    partition_by_archive_day(CHILD, dataset.lake, dataset.empty_lake.children)
    return compute_partition_sizes(CHILD, dataset.empty_lake.children.read())
