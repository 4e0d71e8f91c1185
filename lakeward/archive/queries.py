"""Predefined queries that run the archive jobs on a directory of exported tables, writing only to scratch storage."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lakeward.archive.backfill import (
    REPORT_SCHEMA,
    backfill,
    backfill_strict,
    resume_backfill,
)
from lakeward.archive.loading import APPENDED, ArchiveRun, validate
from lakeward.archive.paged import PAGE_LOG_SCHEMA, PagedBackfill
from lakeward.archive.release import release_logged
from lakeward.archive.rolling import archive, sweep_late_children
from lakeward.archive.snapshot import copy_snapshot, snapshot_schema
from lakeward.entities import CHILD, CHILDREN_FIRST, COPY_LOG_SCHEMA, PARENT, Entity
from lakeward.operators.copies import with_lake_copy_counts
from lakeward.operators.families import family_key
from lakeward.operators.joins import skew_join, union_all
from lakeward.operators.mapping import select_with_entity_label
from lakeward.plans.halving import ROWS_PER_SLICE
from lakeward.session import run_concurrently
from lakeward.sources.dataset import AS_OF, HISTORY, Dataset
from lakeward.sources.table import TablePair

CATCH_UP_START = datetime(2023, 8, 1)
CATCH_UP_END = datetime(2023, 12, 1)
PAGE_SIZES = (ROWS_PER_SLICE, 50)


def backfill_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all historical parent rows into an empty lake table and return its contents."""
    dataset = Dataset(spark, data_dir)
    backfill(
        dataset.source,
        dataset.empty_lake,
        dataset.quarantine,
        HISTORY,
        entities=[PARENT],
    )
    return dataset.empty_lake.parents.read()


def backfill_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill historical child rows into an empty lake table, using the parent's archive day, and return them."""
    dataset = Dataset(spark, data_dir)
    backfill(
        dataset.source,
        dataset.empty_lake,
        dataset.quarantine,
        HISTORY,
        entities=[CHILD],
    )
    return dataset.empty_lake.children.read()


def processed_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the existing lake and return, per entity, the row count reported by the write and the new total."""
    dataset = Dataset(spark, data_dir)
    copied_counts = backfill(dataset.source, dataset.lake, dataset.quarantine, HISTORY)
    return union_all(
        dataset.lake[entity]
        .read()
        .agg(
            lit(entity.name).alias("entity"),
            lit(copied_counts[entity.name]).cast("bigint").alias("copied_rows"),
            count("*").alias("lake_rows"),
        )
        for entity in CHILDREN_FIRST
    )


def backfill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict backfill of child rows and return each hour's status: empty, copied or failed."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_table("children", CHILD.lake_schema)
    reports = dataset.new_table("reports", REPORT_SCHEMA)
    return backfill_strict(dataset.source, lake, reports, HISTORY).slices


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a backfill from the copy log and read the appended rows back from the lake."""
    dataset = Dataset(spark, data_dir)
    run = resume_backfill(
        dataset.source,
        dataset.lake,
        dataset.quarantine,
        dataset.clone("copy_log"),
        HISTORY,
    )
    return union_all(
        select_with_entity_label(
            entity,
            _read_back(entity, run, dataset.lake),
            family_key(entity),
            "archive_day",
            "create_time",
        )
        for entity in CHILDREN_FIRST
    )


def paged_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page logs of backfills stopped within their first multi-page slice and restarted, at two page sizes."""

    def stop_and_restart(entity: Entity, page_size: int) -> DataFrame:
        dataset = Dataset(spark, data_dir)
        lake = TablePair(
            *(dataset.new_table(e.name, e.lake_schema) for e in (PARENT, CHILD))
        )
        logs = dataset.new_table("pages", PAGE_LOG_SCHEMA), dataset.new_table(
            "slices", COPY_LOG_SCHEMA
        )
        job = PagedBackfill(
            entity, dataset.source, lake, dataset.quarantine, *logs, HISTORY, page_size
        )
        job.run(stop_at=col("page_offset") > 0)
        job.run()
        return job.page_log.read().drop("keys_digest")

    runs = (
        partial(stop_and_restart, entity, page_size)
        for entity in CHILDREN_FIRST
        for page_size in PAGE_SIZES
    )
    return union_all(run_concurrently(spark, *runs))


def snapshot_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a full snapshot of the child table with timestamps formatted as strings."""
    dataset = Dataset(spark, data_dir)
    snapshot = dataset.new_table("snapshot", snapshot_schema(CHILD))
    copy_snapshot(CHILD, dataset.source.children, snapshot)
    return snapshot.read()


def rolling_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled archive job and return each row's action, lake copy count and earliest lake creation time."""
    dataset = Dataset(spark, data_dir)
    run = archive(dataset.source, dataset.lake, dataset.quarantine, as_of=AS_OF)
    reports = []
    for entity, ledger in run.ledgers.items():
        enriched_ledger = with_lake_copy_counts(
            ledger,
            dataset.lake[entity].read(),
            entity.key,
            lake_create_time=F.min("create_time"),
        )
        reports.append(
            select_with_entity_label(
                entity,
                enriched_ledger,
                family_key(entity),
                "action",
                "lake_copies",
                "lake_create_time",
            )
        )
    return union_all(reports)


def range_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a four-month catch-up archive and count the present, rejected and appended rows per entity and day."""
    dataset = Dataset(spark, data_dir)
    return archive(
        dataset.source, dataset.lake, dataset.quarantine, CATCH_UP_START, CATCH_UP_END
    ).daily_summary()


def late_children_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive late-arriving children of already archived parents and read them back from the lake."""
    dataset = Dataset(spark, data_dir)
    return _read_back(
        CHILD,
        sweep_late_children(dataset.source, dataset.lake, dataset.quarantine),
        dataset.lake,
    )


def validate_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all source rows and return each quarantined key with the rule it violates.

    Valid rows are written to tables whose key and creation time columns are non-nullable.
    """
    dataset = Dataset(spark, data_dir)
    for entity in CHILDREN_FIRST:
        valid_rows = validate(
            entity, dataset.source[entity].read(), dataset.quarantine[entity]
        )
        dataset.new_table(f"sound_{entity.name}", valid_rows.schema).append(valid_rows)
    rule = col("reason").alias("rule")
    return union_all(
        select_with_entity_label(entity, dataset.quarantine[entity].read(), rule)
        for entity in CHILDREN_FIRST
    )


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantined keys and return each key's action, lake copy count and earliest lake creation time."""
    dataset = Dataset(spark, data_dir)
    report = release_logged(
        dataset.clone("quarantine_log"), dataset.source, dataset.lake
    )
    lake_rows = union_all(
        select_with_entity_label(
            entity,
            dataset.lake[entity].lookup(entity.key, report.select("row_key")),
            "create_time",
        )
        for entity in CHILDREN_FIRST
    )
    aggregations = count("*").alias("lake_copies"), F.min("create_time").alias(
        "lake_create_time"
    )
    lake_stats = lake_rows.groupBy("entity", "row_key").agg(*aggregations)
    return report.join(lake_stats, ["entity", "row_key"], "left").fillna(
        0, ["lake_copies"]
    )


def _read_back(entity: Entity, run: ArchiveRun, lake: TablePair) -> DataFrame:
    appended_keys = (
        run.ledgers[entity]
        .filter(col("action") == APPENDED)
        .select(entity.key, "archive_day")
    )
    return skew_join(lake[entity].read(), appended_keys, entity.key)
