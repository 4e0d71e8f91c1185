"""Ingest streams into append-only tables exactly once, even when changes are redelivered."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from lakeward.changelog.messages import parse_messages
from lakeward.changelog.rows import Predicate, to_changelog_rows, route_changelog
from lakeward.entities import BIGINT, TEXT, Entity, schema_of
from lakeward.sources.table import Table
from lakeward.streaming.job import StreamJob, append_if_absent


def parsed_message_schema(entity: Entity) -> StructType:
    return StructType(
        [*schema_of(message_id=BIGINT, seq=BIGINT, op=TEXT), *entity.schema]
    )


def ingest_changes(changes: DataFrame, change_log: Table) -> StreamJob:
    """Append every distinct change, with its before and after images, to a log table."""
    return StreamJob(
        changes, lambda batch: append_if_absent(change_log, batch, ["seq"])
    )


def ingest_messages(
    entity: Entity, messages: DataFrame, target: Table, quarantine: Table
) -> StreamJob:
    """Append each valid message as a typed change, and quarantine invalid messages with their raw payload."""

    def process_batch(batch: DataFrame) -> None:
        append_if_absent(
            target, batch.filter("reason IS NULL"), ["message_id"], may_repeat=False
        )
        quarantine_messages(batch, quarantine)

    return StreamJob(
        drop_valid_payloads(parse_messages(entity, messages)), process_batch
    )


def quarantine_messages(parsed: DataFrame, quarantine: Table) -> None:
    """Idempotently quarantine parsed messages that have a rejection ``reason``, with their raw payload."""
    append_if_absent(
        quarantine,
        parsed.filter("reason IS NOT NULL"),
        ["message_id"],
        may_repeat=False,
    )


def drop_valid_payloads(parsed: DataFrame) -> DataFrame:
    """Null out the raw payload of valid messages to keep cached batches small; only the quarantine needs it."""
    return parsed.withColumn("payload", when(col("reason").isNotNull(), col("payload")))


def ingest_filtered_changes(
    entity: Entity,
    changes: DataFrame,
    predicates: Mapping[str, Predicate],
    target: Table,
) -> StreamJob:
    """Append each distinct changelog row once for every named predicate that it matches.

    Predicates can reference ``kind`` and any field of the row image. ``target`` must have ``filter_name``, ``seq``,
    ``kind`` and the image fields to retain.
    """
    routed = route_changelog(to_changelog_rows(entity, changes), predicates).select(
        target.columns
    )
    return StreamJob(
        routed,
        lambda batch: append_if_absent(target, batch, ["seq", "kind", "filter_name"]),
    )
