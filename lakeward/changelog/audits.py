"""Detect missed CDC events by checking log continuity or reconciling against the source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when

from lakeward.changelog.history import get_latest_state
from lakeward.changelog.rows import LOG_ORDER, to_changelog_rows
from lakeward.entities import Entity
from lakeward.functions.values import fingerprint
from lakeward.operators.ordering import with_ordered_window_columns
from lakeward.session import materialize


def find_continuity_violations(entity: Entity, changes: DataFrame) -> DataFrame:
    """Return changelog rows inconsistent with the previous row for their key, labelled with the ``problem``.

    A live key can't be added again, only a live key can be retracted, and a retraction must match the most
    recently added image. Images are compared by fingerprint to avoid shuffling payloads.
    """
    image_hash = struct(*fingerprint([col(name) for name in entity.columns])).alias(
        "image"
    )
    changelog = materialize(
        to_changelog_rows(entity, changes)
        .select(entity.key, "kind", *LOG_ORDER, image_hash)
        .distinct()
    )
    windowed = with_ordered_window_columns(
        changelog,
        [entity.key],
        LOG_ORDER,
        previous={"was_live": "is_live", "previous_image": "image"},
    )

    is_live = col("is_live")
    was_live = col("was_live").eqNullSafe(True)
    problem = (
        when(is_live & was_live, "already_live")
        .when(~is_live & ~was_live, "not_live")
        .when(~is_live & (col("image") != col("previous_image")), "image_differs")
    )
    return windowed.select("seq", "kind", entity.key, problem.alias("problem")).filter(
        "problem IS NOT NULL"
    )


def find_source_mismatches(
    entity: Entity, changes: DataFrame, source: DataFrame
) -> DataFrame:
    """Return keys in the CDC stream whose latest state differs from the source. These need a new snapshot."""
    source_rows = source.select(entity.key, struct("*").alias("source"))
    joined = get_latest_state(entity, changes).join(source_rows, entity.key, "left")
    differing_fields = concat_ws(
        ",",
        *(
            when(~col(name).eqNullSafe(col(f"source.{name}")), name)
            for name in entity.columns
        ),
    )
    is_live = col("is_live")
    in_source = col("source").isNotNull()
    compared = joined.withColumn(
        "differing_fields", when(is_live & in_source, differing_fields)
    )
    status = (
        when(is_live & ~in_source, "missed_delete")
        .when(~is_live & in_source, "missed_insert")
        .when(col("differing_fields") != "", "missed_update")
    )
    report = compared.select(
        entity.key,
        col("seq").alias("last_seq"),
        status.alias("status"),
        "differing_fields",
    )
    return report.filter("status IS NOT NULL")
