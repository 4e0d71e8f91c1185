"""Example queries that apply each value conversion to a full exported table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit

from lakeward.entities import CHILD, PARENT
from lakeward.functions import times, values
from lakeward.plans.ranges import ARCHIVE_AGE_DAYS, RETENTION_DAYS, TimeRange, due_date
from lakeward.sources.dataset import AS_OF, Dataset


def round_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each parent's ``upload_ttl`` to the integer stored in the lake and flag overflows."""
    ttl = col("upload_ttl")
    parents_df = Dataset(spark, data_dir).read("src_workflow")
    return parents_df.select(
        PARENT.key,
        values.round_to_int(ttl).alias("rounded_ttl"),
        values.overflows_int(ttl).alias("overflows"),
    )


def timestamp_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each child's creation and update times as strings with microsecond precision."""
    children_df = Dataset(spark, data_dir).read("src_result")
    return children_df.select(
        CHILD.key,
        *(times.format_micros(col(name)).alias(name) for name in CHILD.time_columns),
    )


def normalize_time_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each child's creation time as source wall-clock time, as an instant, and as UTC wall-clock time."""
    instant = times.to_instant(col("create_time"), times.DEFAULT_ZONE)
    children_df = Dataset(spark, data_dir).read("src_result")
    return children_df.select(
        CHILD.key,
        "create_time",
        instant.alias("created_at"),
        times.to_wall_time(instant, "UTC").alias("utc_time"),
    )


def aged_day_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parent's scheduled archive and purge dates, and whether each is due on ``AS_OF``."""
    create_time = col("create_time")
    parents_df = (
        Dataset(spark, data_dir).read("src_workflow").filter(create_time.isNotNull())
    )
    return parents_df.select(
        PARENT.key,
        due_date(create_time, ARCHIVE_AGE_DAYS).alias("archive_on"),
        due_date(create_time, RETENTION_DAYS).alias("purge_on"),
        TimeRange.aged_day(AS_OF, ARCHIVE_AGE_DAYS).holds().alias("archived_today"),
        TimeRange.aged_day(AS_OF, RETENTION_DAYS).holds().alias("purged_today"),
    )


def format_parse_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each parent's creation time with second precision and parse it back into a timestamp."""
    formatted = times.format_seconds(col("create_time"))
    parents_df = Dataset(spark, data_dir).read("src_workflow")
    return parents_df.select(
        PARENT.key,
        formatted.alias("created_text"),
        times.parse_wall_time(formatted).alias("parsed_time"),
    )


def interval_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the interval from each parent's creation to its last update.

    Returns its length in whole seconds, its midpoint, and the end of its first hour, capped at the update time.
    """
    create_time = col("create_time")
    update_time = col("update_time")
    parents_df = (
        Dataset(spark, data_dir).read("src_workflow").dropna(subset=PARENT.time_columns)
    )
    return parents_df.select(
        PARENT.key,
        times.seconds_between(create_time, update_time).alias("span_seconds"),
        times.midpoint(create_time, update_time).alias("midpoint"),
        least(times.add_seconds(create_time, lit(3600)), update_time).alias(
            "first_step_end"
        ),
    )
