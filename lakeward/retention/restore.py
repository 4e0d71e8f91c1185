"""Look up purged rows, query them together with live rows, or restore them to the source."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from lakeward.entities import CHILD, PARENT, Entity
from lakeward.functions.times import DEFAULT_ZONE
from lakeward.operators.copies import deduplicate_by_key, with_lake_copy_counts
from lakeward.operators.joins import filter_by_keys, skew_join
from lakeward.operators.mapping import to_source
from lakeward.session import materialize, materialize_for_size_stats
from lakeward.sources.table import Table, TablePair

log = logging.getLogger(__name__)


def locate_parents(
    requests_df: DataFrame, source_df: DataFrame, lake_df: DataFrame
) -> DataFrame:
    """Return each request with the location of its ``workflow_id``: source, lake, both or neither."""
    keys_df = requests_df.select(PARENT.key).distinct()
    detail_columns = ("workflow_status", "create_time", "update_time")
    live_df = source_df.join(keys_df, PARENT.key, "left_semi").select(
        PARENT.key, *detail_columns, lit(True).alias("in_source")
    )
    archived_df = filter_by_keys(lake_df.select(PARENT.key), PARENT.key, keys_df)
    locations_df = with_lake_copy_counts(
        keys_df.join(live_df, PARENT.key, "left"), archived_df, PARENT.key
    )

    in_source = col("in_source")
    in_lake = col("lake_copies") > 0
    found_in = (
        when(in_source & in_lake, "both")
        .when(in_source, "source")
        .when(in_lake, "lake")
        .otherwise("neither")
    )
    joined_df = skew_join(requests_df, locations_df, PARENT.key, "left").fillna(
        0, ["lake_copies"]
    )
    return joined_df.select(
        *requests_df.columns, found_in.alias("found_in"), *detail_columns, "lake_copies"
    )


def union_source_and_lake(
    entity: Entity,
    source_df: DataFrame,
    lake_df: DataFrame,
    time_zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Return one row per key in the source schema, preferring the source row to the best lake copy. Adds ``tier``."""
    purged_df = skew_join(
        lake_df.select(entity.lake_columns),
        source_df.select(entity.key),
        entity.key,
        "left_anti",
    )
    archived_df = _deduplicate_to_source_schema(
        entity, purged_df, time_zone
    ).withColumn("tier", lit("lake"))
    return source_df.withColumn("tier", lit("source")).unionByName(archived_df)


def restore(
    requests_df: DataFrame,
    source: TablePair,
    lake: TablePair,
    journal: Table,
    time_zone: str = DEFAULT_ZONE,
) -> dict[str, int]:
    """Restore the requested parents that exist only in the lake, along with their children, to the source.

    Parents are inserted first, so readers never see orphans. They are recorded in ``journal`` beforehand: if the job
    fails between the two inserts, the journal distinguishes a restored parent from one that was never purged.
    The entries are removed once the children are inserted, so a repeated request doesn't restore a child deleted since.
    The source is only queried by key. Returns the number of rows inserted per entity.
    """
    keys_df = materialize(requests_df.select(PARENT.key).distinct())
    missing_keys_df = materialize(
        keys_df.join(
            source.parents.lookup(PARENT.key, keys_df, [PARENT.key]),
            PARENT.key,
            "left_anti",
        )
    )
    purged_df = materialize(
        _deduplicate_to_source_schema(
            PARENT,
            filter_by_keys(lake.parents.read(), PARENT.key, missing_keys_df),
            time_zone,
        )
    )
    journal.append_new(purged_df, journal.columns)
    parent_count = source.parents.append(purged_df)

    restored_keys_df = materialize_for_size_stats(
        filter_by_keys(journal.read().select(PARENT.key), PARENT.key, keys_df)
    )
    lake_children_df = lake.children.read()
    # Copies of a child may reference different parents, so deduplicate across all of its copies.
    child_keys_df = materialize_for_size_stats(
        filter_by_keys(lake_children_df, CHILD.family_key, restored_keys_df)
        .select(CHILD.key)
        .distinct()
    )
    deduplicated_df = materialize(
        _deduplicate_to_source_schema(
            CHILD, filter_by_keys(lake_children_df, CHILD.key, child_keys_df), time_zone
        )
    )
    missing_children_df = deduplicated_df.join(
        source.children.lookup(CHILD.key, child_keys_df, [CHILD.key]),
        CHILD.key,
        "left_anti",
    )
    child_count = source.children.append(
        filter_by_keys(
            missing_children_df, CHILD.family_key, restored_keys_df, CHILD.key
        )
    )
    journal.delete(keys_df)
    log.info("restored %d parents and %d children", parent_count, child_count)
    return {PARENT.name: parent_count, CHILD.name: child_count}


def _deduplicate_to_source_schema(
    entity: Entity, lake_df: DataFrame, time_zone: str
) -> DataFrame:
    return to_source(
        entity,
        deduplicate_by_key(lake_df.select(entity.lake_columns), entity.key),
        time_zone,
    )
