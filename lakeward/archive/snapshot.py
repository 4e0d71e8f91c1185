"""Snapshot a full table with timestamps as strings, and load such snapshots into typed lake tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when
from pyspark.sql.types import StructType

from lakeward.archive.loading import conform_to_table
from lakeward.entities import TEXT, Entity, schema_of
from lakeward.functions.times import DEFAULT_ZONE, format_micros, parse_wall_time
from lakeward.operators.mapping import first_failed_rule
from lakeward.session import rebalance_for_write, run_concurrently
from lakeward.sources.table import Table

log = logging.getLogger(__name__)


def snapshot_schema(entity: Entity) -> StructType:
    """Return the entity's source schema with timestamp columns typed as strings."""
    types = {column.name: column.dataType for column in entity.schema}
    return schema_of(**types | dict.fromkeys(entity.time_columns, TEXT))


def copy_snapshot(entity: Entity, source: Table, target: Table) -> int:
    """Insert all source rows missing from ``target``, including orphans, and return the inserted row count.

    Columns are matched by position, so the target may use different names. Timestamps are formatted as
    strings with microsecond precision, without time zone conversion.
    """
    existing_keys = target.read().toDF(*entity.columns).select(entity.key)
    new_rows = (
        source.read()
        .join(existing_keys, entity.key, "left_anti")
        .select(entity.columns)
    )
    count = target.insert(
        new_rows.withColumns(
            {name: format_micros(col(name)) for name in entity.time_columns}
        )
    )
    log.info("copied %d %s rows", count, entity.name)
    return count


def load_snapshot_into_lake(
    entity: Entity,
    snapshot: DataFrame,
    lake: Table,
    quarantine: Table,
    zone: str = DEFAULT_ZONE,
) -> int:
    """Append a snapshot to a lake table, parsing its timestamp strings as local times in ``zone``.

    Rows that have an unparseable timestamp or fail validation are quarantined with their raw snapshot
    values and the first applicable ``reason``. Returns the number of rows appended.
    """
    parsed_rows = snapshot.withColumn("_raw", struct(*entity.columns)).withColumns(
        {name: parse_wall_time(col(name)) for name in entity.time_columns}
    )
    parse_errors = (
        when(col(name).isNull() & col(f"_raw.{name}").isNotNull(), f"unreadable_{name}")
        for name in entity.time_columns
    )
    classified_rows = parsed_rows.withColumn(
        "reason", coalesce(*parse_errors, first_failed_rule(entity))
    )
    valid_rows = conform_to_table(
        entity, classified_rows.filter("reason IS NULL"), lake, zone
    )
    invalid_rows = rebalance_for_write(
        classified_rows.filter("reason IS NOT NULL").select("_raw.*", "reason")
    )
    appended_count, _ = run_concurrently(
        lake.spark,
        lambda: lake.append_new(valid_rows, [entity.key]),
        lambda: quarantine.append_new(invalid_rows, [entity.key, "reason"]),
    )
    return appended_count
