"""Scheduled archive job and the follow-up sweep for late-arriving child rows."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql.functions import col

from lakeward.archive.loading import (
    PRESENT,
    ArchiveRun,
    assign_actions,
    load_with_ledgers,
)
from lakeward.entities import CHILD, CHILDREN_FIRST
from lakeward.functions.times import DEFAULT_ZONE, now
from lakeward.operators.families import get_archive_days, join_children_to_parents
from lakeward.plans.ranges import ARCHIVE_AGE_DAYS, TimeRange
from lakeward.sources.table import TablePair


def archive(
    source: TablePair,
    lake: TablePair,
    quarantine: TablePair,
    start: datetime | None = None,
    end: datetime | None = None,
    *,
    as_of: date | None = None,
    age_days: int = ARCHIVE_AGE_DAYS,
    zone: str = DEFAULT_ZONE,
) -> ArchiveRun:
    """Archive the parents created in ``[start, end)`` along with their children.

    The range defaults to the day that ended ``age_days`` before ``as_of``, which defaults to today in ``zone``.
    Passing only one bound is an error. Children are written before parents and each table skips existing keys,
    so the job is idempotent and a restart completes a partial run.
    """
    window = TimeRange.given_or_aged(start, end, as_of or now(zone).date(), age_days)
    actions = {
        entity: assign_actions(entity, source.extract(entity, window), lake[entity])
        for entity in CHILDREN_FIRST
    }
    return load_with_ledgers(actions, lake, quarantine, zone)


def sweep_late_children(
    source: TablePair, lake: TablePair, quarantine: TablePair, zone: str = DEFAULT_ZONE
) -> ArchiveRun:
    """Archive child rows that are missing from the lake but whose parent is already archived.

    The archive day is read from the lake, so the parent does not need to exist in the source.
    """
    with_archived_parent = join_children_to_parents(
        source.children.read(),
        get_archive_days(lake.parents.read(), zone),
        "archive_day",
    )
    late_children = assign_actions(
        CHILD, source.read_once(with_archived_parent), lake.children
    ).filter(col("action") != PRESENT)
    return load_with_ledgers({CHILD: late_children}, lake, quarantine, zone)
