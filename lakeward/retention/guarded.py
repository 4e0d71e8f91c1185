"""Purge jobs that check the lake before deleting and skip any rows that are not archived."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from lakeward.archive.loading import APPENDED, append_to_lake
from lakeward.archive.rolling import archive
from lakeward.entities import CHILD, CHILDREN_FIRST, UPDATE_TIME_COLUMN, PARENT, Entity
from lakeward.functions.times import DEFAULT_ZONE
from lakeward.operators.copies import with_lake_copy_counts
from lakeward.operators.families import (
    find_dangling_keys,
    family_key,
    find_orphans,
    with_child_counts,
)
from lakeward.operators.joins import (
    flag_existing_keys,
    filter_by_keys,
    narrow_to,
    union_all,
)
from lakeward.plans.ranges import RETENTION_DAYS, TimeRange
from lakeward.reconcile.fields import compare_keys
from lakeward.session import materialize, materialize_for_size_stats
from lakeward.sources.table import Table, TablePair


def check_archive_coverage(
    source: TablePair, lake: TablePair, window: TimeRange
) -> DataFrame:
    """Return each parent created in the range with its ``children`` count and its family's archive coverage.

    ``is_safe`` is true when the parent key and every child key exist in the lake.
    """
    return _compute_coverage(
        source,
        lake,
        window,
        materialize_for_size_stats(_read_child_keys(source, window)),
    )


def preview_purge(source: TablePair, lake: TablePair, window: TimeRange) -> DataFrame:
    """Return daily counts of the rows a purge would delete and how many are unarchived, without modifying data."""
    families = check_archive_coverage(source, lake, window)
    return families.groupBy(col("create_time").cast("date").alias("day")).agg(
        count("*").alias("parents"),
        F.sum("children").alias("children"),
        count_if(~col("is_archived")).alias("unarchived_parents"),
        F.sum("unarchived_children").alias("unarchived_children"),
        count_if(~col("is_safe")).alias("unsafe_families"),
    )


def purge_overdue_families(
    source: TablePair,
    lake: TablePair,
    as_of: date,
    spared: Table,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Purge overdue families whose keys all exist in the lake, and return daily counts of purged and skipped rows.

    Other overdue parents are retained with all their children and recorded in ``spared``. If an interrupted
    purge already deleted a parent's children, the parent is checked on its own so that the purge can complete.
    Rows inserted or updated after the check are retained, along with their parents.
    """
    window = TimeRange.older_than(as_of, retention_days)
    children = materialize(_read_child_keys(source, window, UPDATE_TIME_COLUMN))
    families = materialize(
        _compute_coverage(source, lake, window, children, UPDATE_TIME_COLUMN)
    )
    spared.append_new(families.filter("NOT is_safe"), spared.columns)
    families = _delete_verified_families(source, families, children, col("is_safe"))
    spared.append_new(families.filter("changed_rows > 0"), spared.columns)

    is_purged = col("is_safe") & (col("changed_rows") == 0)
    purged_children = when(
        col("is_safe"), col("children") - col("edited_children")
    ).otherwise(0)
    return families.groupBy(col("create_time").cast("date").alias("day")).agg(
        count_if(is_purged).alias("purged_parents"),
        F.sum(purged_children).alias("purged_children"),
        count_if(~is_purged).alias("spared_parents"),
        F.sum(col("children") + col("late_children") - purged_children).alias(
            "spared_children"
        ),
    )


def archive_and_purge(
    source: TablePair,
    lake: TablePair,
    quarantine: TablePair,
    window: TimeRange,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Archive a range, read it back from the lake to verify it, and delete only the verified families.

    A row is verified if it exists in the lake and every copy matches it in all columns. Any row that fails keeps
    its whole family in the source. Only verified rows are deleted: a row inserted or updated after the check
    counts as unverified and is retained with its parent for the next run. Returns one row per parent.
    """
    archive_run = archive(source, lake, quarantine, window.start, window.end, zone=zone)
    comparisons, row_flags = {}, []
    for entity in CHILDREN_FIRST:
        source_rows = source.extract(entity, window).withColumn(
            "_as_read", col(UPDATE_TIME_COLUMN)
        )
        lake_rows = narrow_to(lake[entity].read(), source_rows, entity.key)
        comparison = compare_keys(
            entity, source_rows, lake_rows, zone, carry=[entity.family_key, "_as_read"]
        )
        comparisons[entity] = materialize(
            comparison.withColumnRenamed("_as_read", UPDATE_TIME_COLUMN)
        )
        is_unverified = (col("lake_copies") == 0) | col("differs")
        appended = archive_run.ledgers[entity].filter(col("action") == APPENDED)
        row_flags += [
            comparisons[entity].select(
                family_key(entity), lit(entity is CHILD), lit(False), is_unverified
            ),
            appended.select(family_key(entity), lit(False), lit(True), lit(False)),
        ]
    count_columns = ("children", "appended_rows", "unverified_rows")
    families = materialize(
        union_all(df.toDF(PARENT.key, *count_columns) for df in row_flags)
        .groupBy(PARENT.key)
        .agg(*(count_if(column).alias(column) for column in count_columns))
        .join(comparisons[PARENT].select(PARENT.key, UPDATE_TIME_COLUMN), PARENT.key)
    )
    is_family_verified = col("unverified_rows") == 0
    families = _delete_verified_families(
        source, families, comparisons[CHILD], is_family_verified
    )
    return families.select(
        PARENT.key,
        (col("children") + col("late_children")).alias("children"),
        "appended_rows",
        (col("unverified_rows") + col("changed_rows")).alias("unverified_rows"),
    ).withColumn("purged", is_family_verified)


def sweep_orphans(
    source: TablePair,
    lake: Table,
    as_of: date,
    retention_days: int = RETENTION_DAYS,
    zone: str = DEFAULT_ZONE,
    dry_run: bool = False,
) -> DataFrame:
    """Archive and delete orphans whose own creation time is past retention; return every orphan with its ``action``.

    An orphan is deleted only if it exists in ``lake``, the lake's child table, after the append.
    An orphan updated concurrently, for example to assign it a parent, is retained and reported as 'spared'.
    A dry run reports the planned actions without applying them.
    """
    children = source.children.read()
    source_orphans = materialize_for_size_stats(
        find_orphans(children, find_dangling_keys(children, source.parents.read()))
    )
    is_expired = TimeRange.older_than(as_of, retention_days).holds()
    action = (
        when(is_expired & col("_held"), "purged")
        .when(is_expired, "archived_and_purged")
        .otherwise("kept")
    )
    orphans = materialize(
        flag_existing_keys(source_orphans, lake.read(), CHILD.key, "_held").withColumn(
            "action", action
        )
    )
    actions = orphans.select(CHILD.key, CHILD.family_key, "action")
    if dry_run:
        return with_lake_copy_counts(actions, lake.read(), CHILD.key)

    append_to_lake(CHILD, orphans.filter("action = 'archived_and_purged'"), lake, zone)
    report = materialize(
        with_lake_copy_counts(
            orphans.select(*actions.columns, UPDATE_TIME_COLUMN), lake.read(), CHILD.key
        )
    )
    rows_to_delete = report.filter("action <> 'kept' AND lake_copies > 0").select(
        CHILD.key, UPDATE_TIME_COLUMN
    )
    if source.children.delete(rows_to_delete) < rows_to_delete.count():
        remaining_keys = materialize(
            source.children.lookup(
                CHILD.key, rows_to_delete.select(CHILD.key), [CHILD.key]
            )
        )
        final_action = when(col("_left"), "spared").otherwise(col("action"))
        report = flag_existing_keys(
            report, remaining_keys, CHILD.key, "_left"
        ).withColumn("action", final_action)
    return report.select(*actions.columns, "lake_copies")


def _read_child_keys(
    source: TablePair, window: TimeRange, *extra_columns: str
) -> DataFrame:
    columns = [CHILD.key, CHILD.family_key, *extra_columns]
    return source.rows_in(CHILD, window, columns).select(columns)


def _compute_coverage(
    source: TablePair,
    lake: TablePair,
    window: TimeRange,
    children: DataFrame,
    *extra_columns: str,
) -> DataFrame:
    columns = [PARENT.key, "create_time", *extra_columns]
    parents = source.extract(PARENT, window, columns).select(columns)
    families = with_child_counts(
        flag_existing_keys(parents, lake.parents.read(), PARENT.key, "is_archived"),
        flag_existing_keys(children, lake.children.read(), CHILD.key, "is_archived"),
        unarchived_children=~col("is_archived"),
    )
    return families.withColumn(
        "is_safe", col("is_archived") & (col("unarchived_children") == 0)
    )


def _delete_verified_families(
    source: TablePair,
    families: DataFrame,
    children: DataFrame,
    is_family_verified: Column,
) -> DataFrame:
    """Delete the checked ``children`` of verified families by primary key, then the parents with no children left.

    Returns ``families`` with counts of the rows retained because they changed after the check: ``late_children``
    (inserted), ``edited_children`` (updated) and ``changed_rows`` (both, plus the parent if it was updated).
    """
    verified_parents = families.filter(is_family_verified).select(
        PARENT.key, UPDATE_TIME_COLUMN
    )
    parent_keys = verified_parents.select(PARENT.key)
    edited_children = _delete_if_unchanged(
        source,
        CHILD,
        filter_by_keys(children, CHILD.family_key, parent_keys, CHILD.key),
    )
    remaining_children = materialize(
        source.children.count_by(CHILD.family_key, parent_keys).toDF(
            PARENT.key, "count"
        )
    )
    edited_parents = _delete_if_unchanged(
        source,
        PARENT,
        verified_parents.join(remaining_children, PARENT.key, "left_anti"),
    )

    counts = {
        "edited_children": edited_children,
        "left_children": remaining_children,
        "edited_parents": edited_parents,
    }
    for column, counts_df in counts.items():
        families = families.join(
            counts_df.toDF(PARENT.key, column), PARENT.key, "left"
        ).fillna(0, [column])
    late_count = col("left_children") - col("edited_children")
    changed_count = col("left_children") + col("edited_parents")
    return families.withColumns(
        {"late_children": late_count, "changed_rows": changed_count}
    )


def _delete_if_unchanged(
    source: TablePair, entity: Entity, verified_rows: DataFrame
) -> DataFrame:
    """Delete rows whose ``update_time`` is unchanged since verification, and count the updated rows per family."""
    table = source[entity]
    columns = list(dict.fromkeys([entity.key, entity.family_key]))
    verified_rows = materialize(verified_rows.select(*columns, UPDATE_TIME_COLUMN))
    edited_rows = verified_rows.limit(0)
    if (
        table.delete(verified_rows.select(entity.key, UPDATE_TIME_COLUMN))
        < verified_rows.count()
    ):
        remaining_rows = table.lookup(
            entity.key, verified_rows.select(entity.key), columns
        )
        edited_rows = materialize(
            remaining_rows.join(verified_rows, columns, "left_semi")
        )
    return edited_rows.groupBy(family_key(entity)).count()
