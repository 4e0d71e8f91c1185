"""Data quality audits for corrupted columns, time zone shifts, orphaned rows and early deletes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    octet_length,
    sha2,
    unix_micros,
    when,
)

from lakeward.entities import CHILD, PARENT, Entity
from lakeward.functions.times import (
    DEFAULT_ZONE,
    HOUR,
    local_day,
    to_micros,
    to_instant,
)
from lakeward.functions.values import integer_divide
from lakeward.operators.families import (
    get_archive_days,
    as_foreign_key,
    find_dangling_keys,
    find_orphans,
    with_child_counts,
)
from lakeward.operators.joins import flag_existing_keys, skew_join, union_all
from lakeward.plans.ranges import RETENTION_DAYS, age_cutoff
from lakeward.sources.table import TablePair

LONGEST_SHUFFLED_BYTES = 64


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row, null, empty and exact distinct counts and the maximum byte length of each text column.

    All columns share one scan and one shuffle. Long values are hashed with SHA-256 to reduce the shuffle size.
    """
    unpivoted = df.unpivot([], list(columns), "field", "value").withColumn(
        "bytes", octet_length("value")
    )
    value_or_hash = when(
        col("bytes") > LONGEST_SHUFFLED_BYTES, sha2("value", 256)
    ).otherwise(col("value"))
    profiles = (
        unpivoted.groupBy("field", "bytes", value_or_hash)
        .count()
        .groupBy("field")
        .agg(
            F.sum("count").alias("total_rows"),
            F.sum(when(col("bytes").isNull(), col("count"))).alias("null_values"),
            F.sum(when(col("bytes") == 0, col("count"))).alias("empty_values"),
            count("bytes").alias("distinct_values"),
            F.max("bytes").cast("bigint").alias("max_bytes"),
        )
    )
    fields = df.sparkSession.range(1).select(explode(lit(list(columns))).alias("field"))
    return fields.join(profiles, "field", "left").fillna(0, profiles.columns[1:-1])


def find_timezone_shifts(
    entity: Entity, source: DataFrame, lake: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Count lake rows whose creation time is off by a whole number of hours, grouped by source day and shift."""
    lake_times = lake.select(entity.key, col("create_time").alias("archived_time"))
    joined = skew_join(lake_times, source.select(entity.key, "create_time"), entity.key)
    shift_micros = unix_micros("archived_time") - unix_micros(
        to_instant(col("create_time"), zone)
    )
    source_day = col("create_time").cast("date")
    is_on_wrong_day = local_day(col("archived_time"), zone) != source_day
    return (
        joined.filter((shift_micros != 0) & (shift_micros % to_micros(HOUR) == 0))
        .groupBy(
            lit(entity.name).alias("entity"),
            source_day.alias("day"),
            integer_divide(shift_micros, to_micros(HOUR)).alias("shift_hours"),
        )
        .agg(
            count("*").alias("shifted_rows"),
            count_if(is_on_wrong_day).alias("wrong_day_rows"),
        )
    )


def audit_orphans(source: TablePair, lake: TablePair) -> DataFrame:
    """Return children with no parent on the same side, with their row count (``copies``) and likely ``reason``."""
    return union_all(
        [
            _audit_side_orphans("source", source, lake),
            _audit_side_orphans("lake", lake, source),
        ]
    )


def find_early_deletes(
    source: TablePair,
    lake: TablePair,
    as_of: date,
    retention_days: int = RETENTION_DAYS,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Find archived families still within retention whose parent or children were deleted from the source."""
    first_retained_day = age_cutoff(as_of, retention_days).date()
    unexpired_parents = get_archive_days(lake.parents.read(), zone).filter(
        col("archive_day") >= first_retained_day
    )
    archived_children = (
        lake.children.read().select(CHILD.key, CHILD.family_key).distinct()
    )
    deleted_children = archived_children.join(
        source.children.read(), CHILD.key, "left_anti"
    )
    families = with_child_counts(
        flag_existing_keys(
            unexpired_parents, source.parents.read(), PARENT.key, "in_source"
        ),
        deleted_children,
    )
    return families.filter("NOT in_source OR children > 0").select(
        PARENT.key,
        "archive_day",
        (~col("in_source")).alias("parent_gone"),
        col("children").alias("children_gone"),
    )


def _audit_side_orphans(
    side: str, tables: TablePair, other_tables: TablePair
) -> DataFrame:
    foreign_key = CHILD.family_key
    children = tables.children.read().select(CHILD.key, foreign_key)
    other_parent_keys = as_foreign_key(other_tables.parents.read())
    dangling_keys = flag_existing_keys(
        find_dangling_keys(children, tables.parents.read()),
        other_parent_keys,
        foreign_key,
        "moved",
    )
    reason = (
        when(col(foreign_key).isNull(), "null_key")
        .when(col("moved"), "parent_on_other_side")
        .otherwise("unknown_parent")
    )
    orphan_counts = (
        find_orphans(children, dangling_keys)
        .groupBy(CHILD.key, foreign_key, "moved")
        .agg(count("*").alias("copies"))
    )
    return orphan_counts.select(
        lit(side).alias("side"),
        CHILD.key,
        foreign_key,
        "copies",
        reason.alias("reason"),
    )
