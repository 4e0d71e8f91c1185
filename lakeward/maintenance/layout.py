"""Partition lake tables by the parent's creation date, maintain that layout, and overwrite daily partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    every,
    ifnull,
    lit,
    octet_length,
)

from lakeward.archive.loading import (
    conform_to_table,
    with_metadata_columns,
    with_stored_versions,
)
from lakeward.entities import CHILD, PARENT, Entity
from lakeward.functions.times import DEFAULT_ZONE, local_day
from lakeward.operators.families import (
    get_archive_days,
    as_foreign_key,
    join_children_to_parents,
    family_key,
)
from lakeward.operators.joins import skew_join
from lakeward.operators.mapping import is_invalid
from lakeward.session import materialize
from lakeward.sources.table import Table, TablePair


def partition_by_archive_day(
    entity: Entity, lake: TablePair, target: Table, time_zone: str = DEFAULT_ZONE
) -> int:
    """Write all of an entity's lake rows, including duplicates, to the empty ``target`` with their ``archive_day``.

    Children whose parent isn't archived get a null ``archive_day``. Other metadata columns that exist only in
    ``target`` are set to null. Returns the number of rows written.
    """
    if not target.read().isEmpty():
        raise ValueError("the target already holds rows")
    if entity is PARENT:
        df = lake.parents.read().withColumn(
            "archive_day", local_day(col("create_time"), time_zone)
        )
    else:
        parent_days = as_foreign_key(get_archive_days(lake.parents.read(), time_zone))
        df = skew_join(
            lake.children.read().drop("archive_day"),
            parent_days,
            CHILD.family_key,
            "left",
        )
    return target.append(with_metadata_columns(df, target.columns))


def refile_children(lake: TablePair, time_zone: str = DEFAULT_ZONE) -> DataFrame:
    """Move archived children to their parent's partition if the parent's date changed or the parent arrived late.

    Only ``archive_day`` is updated, in one atomic commit, and only partitions with affected families are rewritten.
    Children whose parent isn't archived are left unchanged. Returns the number of ``families`` and ``children``
    moved from each ``old_day`` to each ``archive_day``.
    """
    if "archive_day" not in lake.children.columns:
        raise ValueError("the lake's children aren't filed by day")
    children = lake.children.read()
    child_counts = children.groupBy(
        family_key(CHILD), col("archive_day").alias("old_day")
    ).count()
    joined_df = child_counts.join(
        get_archive_days(lake.parents.read(), time_zone), PARENT.key
    )
    moves = materialize(
        joined_df.filter(~col("old_day").eqNullSafe(col("archive_day")))
    )

    if not moves.isEmpty():
        target_days = moves.select(PARENT.key, "archive_day").distinct()
        lake.children.replace(
            join_children_to_parents(
                children.drop("archive_day"), target_days, "archive_day"
            ),
            [CHILD.family_key],
        )
    return moves.groupBy("old_day", "archive_day").agg(
        count("*").alias("families"), F.sum("count").alias("children")
    )


def compute_partition_sizes(entity: Entity, df: DataFrame) -> DataFrame:
    """Return the row count, distinct family count and total UTF-8 text bytes for each ``archive_day``."""
    text_bytes = sum(
        ifnull(octet_length(name).cast("bigint"), lit(0))
        for name in entity.text_columns
    )
    return df.groupBy("archive_day").agg(
        count("*").alias("lake_rows"),
        count_distinct(entity.family_key).alias("families"),
        F.sum(text_bytes).alias("text_bytes"),
    )


def refresh_parent_days(
    source: Table, lake: Table, time_zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Overwrite each ``archive_day`` partition of the lake table from the source, unless that would drop a key.

    A key is at risk if the source has no valid row for it on that day, usually because it was purged.
    Returns one row per day with the number of keys at risk and the row counts before and after the refresh.
    """
    day = col("archive_day").alias("day")
    valid_df = (
        source.read()
        .filter(~is_invalid(PARENT))
        .withColumn("archive_day", col("create_time").cast("date"))
    )
    all_keys = valid_df.select(
        day, PARENT.key, lit(False).alias("in_lake")
    ).unionByName(lake.read().select(day, PARENT.key, lit(True).alias("in_lake")))
    partition_stats = materialize(
        all_keys.groupBy("day", PARENT.key)
        .agg(
            count_if("in_lake").alias("copies"), every("in_lake").alias("only_in_lake")
        )
        .groupBy("day")
        .agg(
            count_if("only_in_lake").alias("keys_at_risk"),
            F.sum("copies").alias("rows_before"),
        )
        .withColumn("refreshed", col("keys_at_risk") == 0)
    )

    if not partition_stats.filter("day IS NULL").isEmpty():
        raise ValueError(
            "the lake has rows without an archive_day, which a refresh would double; file it by day first"
        )

    # Safe to broadcast: there is one row per calendar day, regardless of table size.
    days_to_refresh = broadcast(
        partition_stats.filter("refreshed").select(col("day").alias("archive_day"))
    )
    refresh_df = conform_to_table(
        PARENT,
        valid_df.join(days_to_refresh, "archive_day", "left_semi"),
        lake,
        time_zone,
    )
    lake.replace(with_stored_versions(PARENT, refresh_df, lake), on=["archive_day"])

    counts_after = lake.read().groupBy(day).agg(count("*").alias("rows_after"))
    report = partition_stats.join(counts_after, "day", "left").fillna(0)
    return report.select(
        "day", "keys_at_risk", "refreshed", "rows_before", "rows_after"
    )
