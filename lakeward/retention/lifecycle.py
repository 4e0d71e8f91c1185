"""Daily lifecycle job: archive the day that reached the archive age, then purge the day whose retention expired."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, ifnull, lit, sequence, stack

from lakeward.archive.rolling import archive
from lakeward.entities import CHILD, CHILDREN_FIRST, PARENT
from lakeward.functions.times import DAY, DEFAULT_ZONE
from lakeward.operators.joins import union_all
from lakeward.plans.ranges import ARCHIVE_AGE_DAYS, RETENTION_DAYS, TimeRange, due_date
from lakeward.retention.guarded import check_archive_coverage
from lakeward.retention.purge import delete_families
from lakeward.session import materialize
from lakeward.sources.table import Table, TablePair


def run_lifecycle(
    source: TablePair,
    lake: TablePair,
    quarantine: TablePair,
    journal: Table,
    as_of: date,
    days: int = 1,
    age_days: int = ARCHIVE_AGE_DAYS,
    retention_days: int = RETENTION_DAYS,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Run the daily job for ``days`` days through ``as_of``; return each run's row counts and resulting table sizes.

    The purge deletes rows even if they are not in the lake; ``lost_rows`` counts those rows. A day is
    never purged before it is due for archiving, so sequential and batched runs produce the same tables.
    The runs are batched so that each table is written only once.
    """
    if retention_days < age_days:
        raise ValueError(
            "the retention is shorter than the archive age, so rows would be purged unarchived"
        )
    archive_range = TimeRange.aged_day(as_of, age_days, days)
    archive_run = archive(
        source, lake, quarantine, archive_range.start, archive_range.end, zone=zone
    )

    families = materialize(
        check_archive_coverage(
            source, lake, TimeRange.aged_day(as_of, retention_days, days)
        )
    )
    journal.append_new(families, journal.columns)
    delete_families(source, families)

    run_dates = sequence(lit(as_of - (days - 1) * DAY), lit(as_of))
    appended_counts = archive_run.daily_summary().select(
        due_date(col("archive_day"), age_days).alias("as_of"), "entity", "appended_rows"
    )
    run_stats = (
        _table_sizes(source, lake)
        .withColumn("as_of", explode(run_dates))
        .join(appended_counts, ["as_of", "entity"], "left")
        .join(
            _count_purged_per_run(families, retention_days), ["as_of", "entity"], "left"
        )
        .fillna(0)
    )
    later_runs_window = (
        Window.partitionBy("entity")
        .orderBy("as_of")
        .rowsBetween(1, Window.unboundedFollowing)
    )
    return run_stats.select(
        "as_of",
        "entity",
        "appended_rows",
        "purged_rows",
        "lost_rows",
        (
            col("source_rows")
            + ifnull(F.sum("purged_rows").over(later_runs_window), lit(0))
        ).alias("source_rows"),
        (
            col("lake_rows")
            - ifnull(F.sum("appended_rows").over(later_runs_window), lit(0))
        ).alias("lake_rows"),
    )


def _count_purged_per_run(families: DataFrame, retention_days: int) -> DataFrame:
    parent_columns = (
        lit(PARENT.name),
        lit(1).cast("bigint"),
        (~col("is_archived")).cast("bigint"),
    )
    child_columns = (lit(CHILD.name), "children", "unarchived_children")
    entity_counts = stack(lit(2), *parent_columns, *child_columns).alias(
        "entity", "purged", "lost"
    )
    return (
        families.select(
            due_date(col("create_time"), retention_days).alias("as_of"), entity_counts
        )
        .groupBy("as_of", "entity")
        .agg(F.sum("purged").alias("purged_rows"), F.sum("lost").alias("lost_rows"))
    )


def _table_sizes(source: TablePair, lake: TablePair) -> DataFrame:
    """Return the current ``source_rows`` and ``lake_rows`` counts for each ``entity``."""
    tables_by_side = {"source_rows": source, "lake_rows": lake}
    row_counts = union_all(
        tables[entity]
        .read()
        .groupBy()
        .count()
        .withColumns({"entity": lit(entity.name), "side": lit(side)})
        for side, tables in tables_by_side.items()
        for entity in CHILDREN_FIRST
    )
    return materialize(
        row_counts.groupBy("entity").pivot("side", list(tables_by_side)).sum("count")
    )
