"""Derive point-in-time state, version history, daily net changes and key lineage from a stored changelog."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, max_by, when
from pyspark.sql.types import StructType

from lakeward.changelog.rows import (
    LOG_ORDER,
    to_changelog_rows,
    get_after_images,
    get_before_images,
)
from lakeward.entities import BIGINT, BOOLEAN, DATE, INSTANT, TEXT, Entity, schema_of
from lakeward.functions.times import (
    DEFAULT_ZONE,
    local_day,
    to_instant,
    wall_time_literal,
)
from lakeward.operators.components import connected_components
from lakeward.operators.copies import get_latest_records
from lakeward.operators.joins import skew_join
from lakeward.operators.ordering import with_ordered_window_columns
from lakeward.session import materialize
from lakeward.sources.table import Table


def get_latest_state(entity: Entity, changes: DataFrame) -> DataFrame:
    """Return each key's latest ``seq`` and ``is_live`` flag, plus its field values if it is live."""
    retractions = get_before_images(entity, changes).select(entity.key, *LOG_ORDER)
    versions = get_after_images(entity, changes).select(*entity.columns, *LOG_ORDER)
    return get_latest_records(
        versions.unionByName(retractions, allowMissingColumns=True),
        [entity.key],
        LOG_ORDER,
    )


def get_state_as_of(
    entity: Entity, changes: DataFrame, as_of: datetime, time_zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Reconstruct the table from changes committed before the wall-clock time ``as_of``, with each row's ``seq``."""
    prior_changes = changes.filter(
        col("committed_at") < to_instant(wall_time_literal(as_of), time_zone)
    )
    return (
        get_latest_state(entity, prior_changes)
        .filter("is_live")
        .select(*entity.columns, "seq")
    )


def history_schema(entity: Entity) -> StructType:
    return schema_of(
        entity.schema,
        seq=BIGINT,
        version_no=BIGINT,
        valid_from=INSTANT,
        valid_to=INSTANT,
        is_current=BOOLEAN,
    )


def write_version_history(entity: Entity, changes: DataFrame, target: Table) -> None:
    """Write every version of each key with its validity interval (SCD Type 2), replacing the key's stored history.

    A version ends at the key's next changelog row, so a deleted key has no current version. Intervals are
    computed without payloads; images are shuffled once, to deduplicate redeliveries and join the intervals.
    """
    changelog = materialize(
        to_changelog_rows(entity, changes)
        .select(entity.key, *LOG_ORDER, "committed_at")
        .distinct()
    )
    windowed = with_ordered_window_columns(
        changelog.withColumn("versions", col("is_live").cast("int")),
        [entity.key],
        LOG_ORDER,
        sums={"version_no": "versions"},
        following={"valid_to": "committed_at"},
    )
    validity_intervals = windowed.filter("is_live").select(
        "seq", "version_no", "valid_to"
    )
    versions = (
        get_after_images(entity, changes)
        .dropDuplicates(["seq"])
        .join(validity_intervals, "seq")
        .withColumns(
            {"valid_from": col("committed_at"), "is_current": col("valid_to").isNull()}
        )
    )
    target.replace(versions.select(target.columns), on=[entity.key])


def net_change_schema(entity: Entity) -> StructType:
    return schema_of(
        entity.schema, net_op=TEXT, changes=BIGINT, last_seq=BIGINT, day=DATE
    )


def write_net_changes(
    entity: Entity, changes: DataFrame, target: Table, time_zone: str = DEFAULT_ZONE
) -> None:
    """Write one net insert, update or delete per key and day, with the day's last image, overwriting those days.

    A key inserted and deleted on the same day produces no row. ``changes`` must contain complete days.
    """
    changelog = to_changelog_rows(entity, changes).withColumn(
        "day", local_day(col("committed_at"), time_zone)
    )
    group_cols = [entity.key, "day"]
    # A distinct count needs two shuffles, so compute it without the payload columns.
    daily_stats = changelog.groupBy(*group_cols).agg(
        count_distinct("seq").alias("changes"),
        F.min("seq")
        .eqNullSafe(F.min(when(~col("is_live"), col("seq"))))
        .alias("was_live"),
    )
    was_live = col("was_live")
    is_live = col("is_live")
    net_op = when(was_live & is_live, "u").when(is_live, "c").otherwise("d")
    net_changes = (
        get_latest_records(changelog, group_cols, LOG_ORDER)
        .join(daily_stats, group_cols)
        .filter(was_live | is_live)
    )
    target.replace(
        net_changes.withColumns({"net_op": net_op, "last_seq": col("seq")}).select(
            target.columns
        ),
        ["day"],
    )


def resolve_key_lineage(entity: Entity, changes: DataFrame) -> DataFrame:
    """Map every key involved in a rename to the most recently assigned key in its rename chain."""
    old_key = col(f"before.{entity.key}")
    new_key = col(f"after.{entity.key}")
    renames = materialize(
        changes.filter((col("op") == "u") & (old_key != new_key))
        .groupBy(old_key.alias("old_key"), new_key.alias("node"))
        .agg(F.max("seq").alias("seq"))
    )
    components = connected_components(renames.select("old_key", "node"))
    latest_assignments = renames.groupBy("node").agg(F.max("seq").alias("seq"))
    component_stats = (
        components.join(latest_assignments, "node", "left")
        .groupBy("component")
        .agg(max_by("node", "seq").alias("latest_id"), count("*").alias("group_keys"))
    )
    return skew_join(components, component_stats, "component", spread="node").select(
        col("node").alias(entity.key),
        "latest_id",
        "group_keys",
        (col("node") != col("latest_id")).alias("is_superseded"),
    )
