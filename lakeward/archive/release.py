"""Archive previously quarantined rows that have since been fixed in the source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from lakeward.archive.loading import append_to_lake
from lakeward.entities import CHILD, CHILDREN_FIRST, PARENT, Entity
from lakeward.functions.times import DEFAULT_ZONE
from lakeward.operators.families import get_archive_days, with_parent_days
from lakeward.operators.joins import flag_existing_keys, union_all
from lakeward.operators.mapping import (
    first_failed_rule,
    is_invalid,
    select_with_entity_label,
)
from lakeward.session import materialize, materialize_for_size_stats
from lakeward.sources.table import Table, TablePair

_RESOLVED_CONDITION = "action IN ('released', 'present')"


def release_logged(
    quarantine_log: Table, source: TablePair, lake: TablePair, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Reprocess a quarantine log and return the ``entries`` count and ``action`` per ``entity`` and ``row_key``.

    The action is ``gone`` (missing from the source), ``unfit`` (still invalid, with the current ``reason``),
    ``present`` (already in the lake) or ``released``. Present and released entries are deleted from the log,
    but only after both appends, so a restart loses no data.
    """
    entry_counts = materialize(
        quarantine_log.read()
        .groupBy("entity", "row_key")
        .agg(count("*").alias("entries"))
    )
    keys = {
        entity: entry_counts.filter(col("entity") == entity.name).select("row_key")
        for entity in CHILDREN_FIRST
    }
    actions = union_all(
        _release(entity, keys[entity], source, lake, zone) for entity in CHILDREN_FIRST
    )
    quarantine_log.delete(
        actions.filter(_RESOLVED_CONDITION).select("row_key", "entity")
    )
    return entry_counts.join(actions, ["entity", "row_key"], "left").fillna(
        "gone", ["action"]
    )


def release_quarantined(
    quarantine: TablePair, source: TablePair, lake: TablePair, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Like :func:`release_logged`, but for the archive jobs' quarantine tables. Return the keys still in the source."""
    reports = []
    for entity in CHILDREN_FIRST:
        keys = materialize(quarantine[entity].read().select(entity.key).distinct())
        reports.append(_release(entity, keys, source, lake, zone))
        quarantine[entity].delete(
            reports[-1]
            .filter(_RESOLVED_CONDITION)
            .select(col("row_key").alias(entity.key))
        )
    return union_all(reports)


def _release(
    entity: Entity, keys: DataFrame, source: TablePair, lake: TablePair, zone: str
) -> DataFrame:
    rows = flag_existing_keys(
        materialize_for_size_stats(source[entity].lookup(entity.key, keys)),
        lake[entity].read(),
        entity.key,
        "_held",
    )
    action = (
        when(is_invalid(entity), "unfit")
        .when(col("_held"), "present")
        .otherwise("released")
    )
    classified_rows = materialize(
        rows.withColumns({"action": action, "reason": first_failed_rule(entity)})
    )
    released_rows = classified_rows.filter("action = 'released'")
    if entity is CHILD and "archive_day" in lake.children.columns:
        released_rows = _with_parent_archive_day(
            released_rows, source.parents, lake.parents, zone
        )
    append_to_lake(entity, released_rows, lake[entity], zone)
    return select_with_entity_label(entity, classified_rows, "action", "reason")


def _with_parent_archive_day(
    children: DataFrame, source: Table, lake: Table, zone: str
) -> DataFrame:
    """Add the parent's ``archive_day`` from the source, falling back to the lake for parents no longer in the source."""
    parent_keys = children.select(CHILD.family_key)
    source_parents = source.lookup(PARENT.key, parent_keys, [PARENT.key, "create_time"])
    children_with_day = with_parent_days(
        children,
        source_parents.withColumn("archive_day", col("create_time").cast("date")),
    )
    return with_parent_days(
        children_with_day, get_archive_days(lake.lookup(PARENT.key, parent_keys), zone)
    )
