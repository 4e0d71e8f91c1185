"""Key-level lake maintenance: deduplicate rows, repair mismatched rows and upsert recent updates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from lakeward.archive.loading import (
    conform_to_table,
    quarantine_invalid_rows,
    with_stored_versions,
)
from lakeward.entities import PARENT, WALL_TIME, Entity, schema_of
from lakeward.functions.times import (
    DEFAULT_ZONE,
    HOUR,
    now,
    to_instant,
    wall_time_literal,
)
from lakeward.operators.copies import deduplicate_by_key, with_lake_copy_counts
from lakeward.operators.joins import filter_by_keys, narrow_to, bloom_prefilter
from lakeward.operators.mapping import is_invalid
from lakeward.plans.ranges import TimeRange
from lakeward.reconcile.fields import compare_keys
from lakeward.session import materialize, materialize_for_size_stats
from lakeward.sources.table import Table, TablePair

WATERMARK_SCHEMA = schema_of(mark=WALL_TIME)
# Updates can commit out of timestamp order. The overlap is safe because already merged rows are skipped.
WATERMARK_OVERLAP = HOUR


def deduplicate(entity: Entity, lake: Table) -> DataFrame:
    """Keep only the latest row per key, and return the duplicated keys with their row count in ``copies``.

    Duplicates are detected from the key column alone, so full rows are shuffled only for duplicated keys.
    """
    duplicate_keys = materialize(
        lake.read()
        .groupBy(entity.key)
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicate_rows = filter_by_keys(
        lake.read(), entity.key, duplicate_keys.select(entity.key)
    )
    lake.replace(
        with_stored_versions(
            entity, deduplicate_by_key(duplicate_rows, entity.key), lake
        ),
        on=[entity.key],
    )
    return duplicate_keys


def repair(
    entity: Entity,
    source: TablePair,
    lake: Table,
    time_range: TimeRange,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Ensure each valid source row in the time range appears in the lake exactly once and matches the source.

    Returns the key of each such row with its ``action``: inserted, replaced or verified. Other lake rows,
    such as those already purged from the source, are not modified.
    """
    valid_df = source.extract(entity, time_range).filter(~is_invalid(entity))
    lake_df = narrow_to(lake.read(), valid_df, entity.key)
    is_in_sync = (col("lake_copies") == 1) & ~col("differs")
    action = (
        when(col("lake_copies") == 0, "inserted")
        .when(is_in_sync, "verified")
        .otherwise("replaced")
    )
    actions = materialize(
        compare_keys(entity, valid_df, lake_df, zone).select(
            entity.key, action.alias("action")
        )
    )

    repair_keys = materialize_for_size_stats(
        actions.filter("action <> 'verified'").select(entity.key)
    )
    repairs_df = bloom_prefilter(valid_df, entity.key, repair_keys).join(
        repair_keys, entity.key, "left_semi"
    )
    lake.replace(
        with_stored_versions(
            entity, conform_to_table(entity, repairs_df, lake, zone), lake
        ),
        on=[entity.key],
    )
    return actions


def upsert_updated_parents(
    source: Table,
    lake: Table,
    quarantine: Table,
    watermarks: Table,
    since: datetime | None = None,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Upsert the parents updated at or after ``since``, which defaults to the latest stored watermark.

    Returns each parent's key with its ``action``: rejected, inserted, skipped (the lake row is at least as
    recent) or updated. The next watermark is set slightly before the latest update this run read, ignoring
    timestamps later than the start of the run, so no updates are missed however far a replica or export
    lags. The watermark is stored only after the merge, so an interrupted run can safely be retried.
    """
    started_at = now(zone)
    since = since or watermarks.read().agg(F.max("mark")).first()[0]
    if since is None:
        raise ValueError("no mark is stored yet; say since when to merge")

    updates_df = source.read().filter(col("update_time") >= wall_time_literal(since))
    action = (
        when(is_invalid(PARENT), "rejected")
        .when(col("lake_copies") == 0, "inserted")
        .when(col("archived_edit") >= to_instant(col("update_time"), zone), "skipped")
        .otherwise("updated")
    )
    comparison_df = with_lake_copy_counts(
        updates_df, lake.read(), PARENT.key, archived_edit=F.max("update_time")
    )
    classified_df = materialize(comparison_df.withColumn("action", action))

    upserts_df = conform_to_table(
        PARENT, classified_df.filter("action IN ('inserted', 'updated')"), lake, zone
    )
    lake.replace(with_stored_versions(PARENT, upserts_df, lake), on=[PARENT.key])
    quarantine_invalid_rows(PARENT, classified_df, quarantine)
    next_watermark = greatest(
        F.max("update_time") - lit(WATERMARK_OVERLAP), wall_time_literal(since)
    )
    watermarks.append(
        classified_df.filter(col("update_time") <= wall_time_literal(started_at)).agg(
            next_watermark.alias("mark")
        )
    )
    return classified_df.select(PARENT.key, "action")
