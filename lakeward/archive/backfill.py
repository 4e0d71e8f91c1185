"""Backfill a historical time range: in a single batch, by hour with a status report, or by resuming an earlier run."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    when,
)

from lakeward.archive.loading import (
    APPENDED,
    ArchiveRun,
    append_to_lake,
    assign_actions,
    load,
    load_with_ledgers,
)
from lakeward.entities import (
    BIGINT,
    CHILD,
    CHILDREN_FIRST,
    PARENT,
    TEXT,
    WALL_TIME,
    Entity,
    schema_of,
)
from lakeward.functions.times import DEFAULT_ZONE, now, wall_time_literal
from lakeward.operators.joins import skew_join, union_all
from lakeward.operators.mapping import is_invalid
from lakeward.plans.gaps import DONE, WRITE_ERROR, join_to_gaps, find_gaps
from lakeward.plans.grids import TimeGrid
from lakeward.plans.ranges import TimeRange
from lakeward.session import materialize, materialize_for_size_stats
from lakeward.sources.table import Table, TablePair

log = logging.getLogger(__name__)

REPORT_SCHEMA = schema_of(
    slice_start=WALL_TIME,
    slice_end=WALL_TIME,
    expected_rows=BIGINT,
    written_rows=BIGINT,
    status=TEXT,
)


def backfill(
    source: TablePair,
    lake: TablePair,
    quarantine: TablePair,
    window: TimeRange,
    zone: str = DEFAULT_ZONE,
    entities: Sequence[Entity] = CHILDREN_FIRST,
    copy_log: Table | None = None,
) -> dict[str, int]:
    """Archive the rows whose parent was created in ``window`` and return the copied row count per entity.

    Each table is written once for the whole range. Keys already in the lake are skipped, and invalid
    rows are quarantined. The range is then marked as done in ``copy_log``, if provided.
    """
    actions = {
        entity: assign_actions(entity, source.extract(entity, window), lake[entity])
        for entity in entities
    }
    copied_counts = load(actions, lake, quarantine, zone)
    if copy_log:
        full_range = (
            TimeGrid(window, window.duration)
            .slices(lake.spark)
            .withColumn("outcome", lit(DONE))
        )
        log_slices(
            copy_log,
            union_all(
                full_range.withColumn("entity", lit(entity.name)) for entity in entities
            ),
            zone,
        )
    return copied_counts


@dataclass(frozen=True)
class SliceReport:
    """The stored report of a :func:`backfill_strict` run, with one row per hour."""

    slices: DataFrame

    @property
    def failed(self) -> DataFrame:
        """The failed slices, which need a rerun once their rows are fixed."""
        return self.slices.filter(col("status") == "failed")


def backfill_strict(
    source: TablePair,
    lake: Table,
    reports: Table,
    window: TimeRange,
    zone: str = DEFAULT_ZONE,
    entity: Entity = CHILD,
    copy_log: Table | None = None,
) -> SliceReport:
    """Archive each hour on an all-or-nothing basis and record its status: empty, copied or failed.

    An hour with an invalid row fails without affecting other hours. ``written_rows`` is counted in the lake
    after the write. Rerunning the range loads the corrected hours and leaves the rest unchanged. Every hour is
    also recorded in ``copy_log``, if provided, where failed hours appear as gaps.
    """
    grid = TimeGrid(window)
    rows = source.extract(entity, window).withColumn(
        "slice_no", grid.slice_no("parent_time")
    )
    expected = materialize(
        rows.groupBy("slice_no").agg(
            count("*").alias("expected_rows"),
            count_if(is_invalid(entity)).alias("unfit"),
        )
    )
    valid_slice_rows = skew_join(
        rows,
        expected.filter("unfit > 0").select("slice_no"),
        "slice_no",
        "left_anti",
        entity.key,
    )
    append_to_lake(
        entity,
        assign_actions(entity, valid_slice_rows, lake).filter(
            col("action") == APPENDED
        ),
        lake,
        zone,
    )

    parents = materialize_for_size_stats(
        source.rows_in(PARENT, window, [PARENT.key]).select(
            PARENT.key, grid.slice_no("parent_time")
        )
    )
    counts_by_parent = lake.count_by(
        entity.family_key, parents.select(PARENT.key)
    ).toDF(PARENT.key, "count")
    written = (
        parents.join(counts_by_parent, PARENT.key)
        .groupBy("slice_no")
        .agg(F.sum("count").alias("written_rows"))
    )
    is_failed = (col("unfit") > 0) | (col("written_rows") < col("expected_rows"))
    status = (
        when(col("expected_rows") == 0, "empty")
        .when(is_failed, "failed")
        .otherwise("copied")
    )
    report = (
        grid.slices(lake.spark)
        .join(expected, "slice_no", "left")
        .join(written, "slice_no", "left")
        .fillna(0)
    )
    reports.replace(
        report.withColumn("status", status).select(reports.columns), on=["slice_start"]
    )

    result = SliceReport(reports.read().filter(window.holds("slice_start")))
    if copy_log:
        log_outcome = when(col("status") == "failed", WRITE_ERROR).otherwise(DONE)
        log_slices(
            copy_log,
            result.slices.withColumns(
                {"entity": lit(entity.name), "outcome": log_outcome}
            ),
            zone,
        )
    if failed_count := result.failed.count():
        log.warning("%d of %d slices failed and need a rerun", failed_count, len(grid))
    return result


def resume_backfill(
    source: TablePair,
    lake: TablePair,
    quarantine: TablePair,
    copy_log: Table,
    window: TimeRange,
    zone: str = DEFAULT_ZONE,
) -> ArchiveRun:
    """Archive the time ranges not covered by a completed slice in the copy log.

    A failed attempt may have written some rows, so keys are still checked against the lake. The
    gaps are logged as done only after both tables are written.
    """
    gaps = find_gaps(copy_log.read(), window)
    actions = {}
    for entity in CHILDREN_FIRST:
        rows = source.extract(entity, window).withColumn("entity", lit(entity.name))
        actions[entity] = assign_actions(
            entity, join_to_gaps(rows, "parent_time", gaps, entity.key), lake[entity]
        )
    run = load_with_ledgers(actions, lake, quarantine, zone)
    log_slices(
        copy_log,
        gaps.toDF("entity", "slice_start", "slice_end").withColumn(
            "outcome", lit(DONE)
        ),
        zone,
    )
    return run


def log_slices(copy_log: Table, slices: DataFrame, zone: str) -> None:
    """Append one copy log entry per slice. Requires ``entity``, ``slice_start``, ``slice_end`` and ``outcome``."""
    last_id = copy_log.read().agg(F.max("log_id")).first()[0] or 0
    log_id = monotonically_increasing_id() + last_id + 1
    entries = slices.withColumns(
        {"log_id": log_id, "attempt": lit(1), "logged_at": wall_time_literal(now(zone))}
    )
    copy_log.append(entries.select(copy_log.columns))
