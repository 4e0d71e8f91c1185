"""Predefined queries for planning copy and purge jobs over a directory of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, ifnull, lit

from lakeward.entities import CHILD, PARENT
from lakeward.operators.families import get_entity_weights, with_child_counts
from lakeward.operators.joins import union_all
from lakeward.operators.mapping import select_with_entity_label
from lakeward.plans.gaps import build_gap_report
from lakeward.plans.grids import TimeGrid, hourly_and_daily_counts, count_rows_per_slice
from lakeward.sources.dataset import HISTORY, PURGE_RANGE, WORKERS, Dataset

SPOT_CHECK_STRIDE = 100


def count_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parents created in the ``HISTORY`` range."""
    parents, _ = _read_source_tables(spark, data_dir)
    return parents.filter(HISTORY.holds()).agg(count("*").alias("parents"))


def count_children_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the children whose parent was created in the ``HISTORY`` range."""
    parents, children = _read_source_tables(spark, data_dir)
    families = with_child_counts(parents.filter(HISTORY.holds()), children)
    return families.agg(ifnull(F.sum("children"), lit(0)).alias("children"))


def hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parents created in every hour of ``HISTORY``, from its first date through its last, inclusive."""
    return count_rows_per_slice(
        *_read_source_tables(spark, data_dir), TimeGrid(HISTORY)
    ).select("slice_start", "slice_end", "parents")


def hourly_to_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parents and their children per hour, with daily totals."""
    return hourly_and_daily_counts(*_read_source_tables(spark, data_dir), HISTORY)


def stepped_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that would be deleted in each one-hour slice of the purge range."""
    slice_counts = count_rows_per_slice(
        *_read_source_tables(spark, data_dir), TimeGrid(PURGE_RANGE)
    )
    return slice_counts.withColumnRenamed("slice_no", "step_no").drop("max_children")


def equal_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the skew across workers when the purge range is split into equal-duration slices."""
    return count_rows_per_slice(
        *_read_source_tables(spark, data_dir), TimeGrid.equal(PURGE_RANGE, WORKERS)
    )


def backfill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time ranges that no logged run has copied and the data left to backfill in each."""
    return build_gap_report(
        *_read_source_tables(spark, data_dir),
        Dataset(spark, data_dir).read("copy_log"),
        HISTORY,
    )


def _read_source_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    return dataset.read("src_workflow"), dataset.read("src_result")
