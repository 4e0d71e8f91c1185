"""Predefined queries that run the purge and restore jobs on writable clones of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeward.entities import CHILDREN_FIRST, JOURNAL_SCHEMA, PARENT
from lakeward.functions.times import DAY
from lakeward.operators.families import family_key
from lakeward.operators.joins import union_all
from lakeward.operators.mapping import select_with_entity_label
from lakeward.retention.guarded import (
    archive_and_purge,
    purge_overdue_families,
    preview_purge,
    sweep_orphans,
)
from lakeward.retention.lifecycle import run_lifecycle
from lakeward.retention.restore import union_source_and_lake, locate_parents, restore
from lakeward.sources.dataset import AS_OF, PURGE_RANGE, Dataset
from lakeward.sources.table import Table, TablePair

LIFECYCLE_DAYS = 7


def purge_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, what purging a time range would delete and how much of it is not archived."""
    dataset = Dataset(spark, data_dir)
    return preview_purge(dataset.source, dataset.lake, PURGE_RANGE)


def retention_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge overdue families and report, per day, those purged and those skipped as not fully archived."""
    dataset = Dataset(spark, data_dir)
    return purge_overdue_families(
        dataset.source, dataset.lake, AS_OF, spared=_create_journal(dataset)
    )


def archive_then_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the families in a time range, purge those that pass verification, and return each outcome."""
    dataset = Dataset(spark, data_dir)
    return archive_and_purge(
        dataset.source, dataset.lake, dataset.quarantine, PURGE_RANGE
    )


def orphan_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean up orphaned source rows and report whether each was kept, purged, or archived and then purged."""
    dataset = Dataset(spark, data_dir)
    return sweep_orphans(dataset.source, dataset.lake.children, AS_OF)


def daily_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a week of scheduled archive and purge jobs and report the changes to the source and the lake."""
    dataset = Dataset(spark, data_dir)
    last_run = AS_OF + (LIFECYCLE_DAYS - 1) * DAY
    return run_lifecycle(
        dataset.source,
        dataset.lake,
        dataset.quarantine,
        _create_journal(dataset),
        last_run,
        LIFECYCLE_DAYS,
    )


def key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each requested parent is in the source, the lake, both or neither."""
    dataset = Dataset(spark, data_dir)
    return locate_parents(
        dataset.read("requested_keys"),
        dataset.read("src_workflow"),
        dataset.read("lake_workflows"),
    )


def source_and_lake_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all live and archived parents, deduplicated by key."""
    dataset = Dataset(spark, data_dir)
    return union_source_and_lake(
        PARENT, dataset.read("src_workflow"), dataset.read("lake_workflows")
    )


def restore_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the requested families from the lake and return the rows added to the source."""
    dataset = Dataset(spark, data_dir)
    original_source = Dataset(spark, data_dir).source
    requests_df = dataset.read("requested_keys")
    restore(requests_df, dataset.source, dataset.lake, _create_journal(dataset))
    return _diff_snapshots(
        dataset.source,
        original_source,
        requests_df,
        "create_time",
        "update_time",
        "log",
        "metric",
    )


def _create_journal(dataset: Dataset) -> Table:
    return dataset.new_table("journal", JOURNAL_SCHEMA)


def _list_entity_rows(tables: TablePair, *columns: str) -> DataFrame:
    return union_all(
        select_with_entity_label(
            entity, tables[entity].read(), family_key(entity), *columns
        )
        for entity in CHILDREN_FIRST
    )


def _diff_snapshots(
    left: TablePair, right: TablePair, parents_df: DataFrame, *columns: str
) -> DataFrame:
    """Return the given families' rows whose keys are in ``left`` but not ``right``. Other families aren't shuffled."""
    diff_dfs = []
    for entity in CHILDREN_FIRST:
        left_df, right_df = (
            snapshot[entity].lookup(entity.family_key, parents_df.select(PARENT.key))
            for snapshot in (left, right)
        )
        diff_dfs.append(
            select_with_entity_label(
                entity,
                left_df.join(right_df, entity.key, "left_anti"),
                family_key(entity),
                *columns,
            )
        )
    return union_all(diff_dfs)
