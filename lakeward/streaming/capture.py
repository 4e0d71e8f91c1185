"""Apply CDC streams to tables: an archive that ignores deletes, and a mirror that applies them.

Each micro-batch rewrites the partitions that contain its keys. Most changes affect recent rows, so partition these
tables by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import StructType

from lakeward.archive.loading import conform_to_table
from lakeward.changelog.messages import parse_messages
from lakeward.changelog.rows import (
    AFTER_KIND_BY_OP,
    LOG_ORDER,
    to_changelog_rows,
    get_after_images,
)
from lakeward.entities import (
    BIGINT,
    BOOLEAN,
    CHILD,
    DATE,
    INSTANT,
    MESSAGE_ORDER,
    PARENT,
    TEXT,
    Entity,
    schema_of,
)
from lakeward.functions.times import DEFAULT_ZONE, overflows_instant
from lakeward.operators.copies import get_latest_records
from lakeward.operators.families import get_archive_days, with_parent_days
from lakeward.operators.mapping import first_failed_rule, is_invalid, refused
from lakeward.session import materialize_for_size_stats, run_concurrently
from lakeward.sources.table import Table
from lakeward.streaming.ingest import drop_valid_payloads, quarantine_messages
from lakeward.streaming.job import StreamJob, append_if_absent, upsert


def archive_schema(entity: Entity) -> StructType:
    """Return the lake schema plus the ``seq`` of the change that wrote each row."""
    return schema_of(entity.lake_schema, seq=BIGINT)


def message_archive_schema(entity: Entity) -> StructType:
    return schema_of(archive_schema(entity), message_id=BIGINT)


def rejected_image_schema(entity: Entity) -> StructType:
    return schema_of(entity.quarantine_schema, seq=BIGINT)


def versions_schema(entity: Entity) -> StructType:
    """Return the schema for tracking changes applied to a lake table that has no version columns."""
    return schema_of(**{entity.key: TEXT}, seq=BIGINT, message_id=BIGINT)


def mirror_schema(entity: Entity) -> StructType:
    return schema_of(
        entity.schema, seq=BIGINT, is_live=BOOLEAN, committed_at=INSTANT, own_day=DATE
    )


def archive_changes(
    entity: Entity,
    changes: DataFrame,
    lake: Table,
    quarantine: Table,
    zone: str = DEFAULT_ZONE,
    versions: Table | None = None,
) -> StreamJob:
    """Upsert the latest valid version of each key into a lake table. Deletes are ignored, so rows survive purges.

    The table may contain batch-loaded rows with a null ``seq``; a change replaces all rows with its key. A table
    without that column keeps its existing schema and requires a ``versions`` table instead.
    """

    def process_batch(images: DataFrame) -> None:
        valid_rows = conform_to_table(
            entity, images.filter(~is_invalid(entity)), lake, zone, also=MESSAGE_ORDER
        )
        run_concurrently(
            lake.spark,
            lambda: upsert(lake, valid_rows, entity.key, ["seq"], versions),
            lambda: append_if_absent(
                quarantine, refused(entity, images), ["seq", "reason"]
            ),
        )

    return StreamJob(get_after_images(entity, changes), process_batch)


def archive_messages(
    entity: Entity,
    messages: DataFrame,
    lake: Table,
    quarantine: Table,
    zone: str = DEFAULT_ZONE,
    versions: Table | None = None,
    parents: Table | None = None,
) -> StreamJob:
    """Like :func:`archive_changes`, but for raw messages. Malformed and invalid messages are quarantined as received.

    If ``lake`` partitions children by ``archive_day``, the lake's ``parents`` table is required. A child whose
    parent is missing from it keeps its existing archive day, if any.
    """
    needs_parent_day = entity is CHILD and "archive_day" in lake.columns
    if needs_parent_day and not parents:
        raise ValueError(
            "children are filed under their parent's day, so the lake's parents are needed"
        )

    def upsert_valid_rows(valid_rows: DataFrame) -> None:
        if needs_parent_day:
            valid_rows = _with_archive_day(
                materialize_for_size_stats(
                    get_latest_records(valid_rows, [CHILD.key], MESSAGE_ORDER)
                ),
                parents,
                lake,
                zone,
            )
        upsert(
            lake,
            conform_to_table(entity, valid_rows, lake, zone, also=MESSAGE_ORDER),
            entity.key,
            MESSAGE_ORDER,
            versions,
        )

    def process_batch(batch: DataFrame) -> None:
        valid_rows = batch.filter("reason IS NULL")
        run_concurrently(
            lake.spark,
            lambda: upsert_valid_rows(valid_rows),
            lambda: quarantine_messages(batch, quarantine),
        )

    return StreamJob(archivable_messages(entity, messages, zone), process_batch)


def archivable_messages(entity: Entity, messages: DataFrame, zone: str) -> DataFrame:
    """Parse messages and drop valid deletes; ``reason`` is also set for images that fail lake validation."""
    parsed = parse_messages(entity, messages).filter(
        col("reason").isNotNull() | col("op").isin(*AFTER_KIND_BY_OP)
    )
    overflow_reasons = (
        when(overflows_instant(col(name), zone), f"{name}_out_of_range")
        for name in entity.time_columns
    )
    return drop_valid_payloads(
        parsed.withColumn(
            "reason", coalesce("reason", first_failed_rule(entity), *overflow_reasons)
        )
    )


def mirror_changes(entity: Entity, changes: DataFrame, mirror: Table) -> StreamJob:
    """Upsert the latest changelog row for each key into a mirror table.

    Deleted keys are retained as tombstones so that a late-arriving older change cannot restore them. Read the
    table through :func:`get_live_rows` or :func:`with_deletion_status`.
    """
    changelog = to_changelog_rows(entity, changes).withColumn(
        "own_day", col("create_time").cast("date")
    )
    return StreamJob(
        changelog, lambda batch: upsert(mirror, batch, entity.key, LOG_ORDER)
    )


def get_live_rows(mirror: Table) -> DataFrame:
    """Return the mirrored rows that still exist in the source, with each row's ``seq``."""
    return mirror.read().filter("is_live").drop("is_live", "committed_at", "own_day")


def with_deletion_status(mirror: Table) -> DataFrame:
    """Return all mirrored rows, including tombstones, with ``is_deleted`` and ``deleted_at`` columns."""
    is_deleted = ~col("is_live")
    deletion_columns = {
        "is_deleted": is_deleted,
        "deleted_at": when(is_deleted, col("committed_at")),
    }
    return (
        mirror.read()
        .withColumns(deletion_columns)
        .drop("is_live", "committed_at", "own_day")
    )


def _with_archive_day(
    children: DataFrame, parents: Table, child_table: Table, zone: str
) -> DataFrame:
    parent_days = get_archive_days(
        parents.lookup(PARENT.key, children.select(CHILD.family_key)), zone
    )
    existing = child_table.lookup(CHILD.key, children.select(CHILD.key))
    existing = existing.groupBy(CHILD.key).agg(
        F.min("archive_day").alias("earlier_day")
    )
    joined = with_parent_days(children, parent_days).join(existing, CHILD.key, "left")
    return joined.withColumn("archive_day", coalesce("archive_day", "earlier_day"))
