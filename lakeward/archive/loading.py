"""Load step shared by all archive jobs: assign an action to each source row, then write it accordingly."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from lakeward.entities import METADATA_COLUMNS, MESSAGE_ORDER, PARENT, Entity
from lakeward.operators.joins import (
    flag_existing_keys,
    narrow_to,
    force_shuffle_join,
    union_all,
)
from lakeward.operators.mapping import is_invalid, refused, require_not_null, to_lake
from lakeward.session import rebalance_for_write, materialize, run_concurrently
from lakeward.sources.table import Table, TablePair

log = logging.getLogger(__name__)

PRESENT = "present"
REJECTED = "rejected"
APPENDED = "appended"


class InvalidRowsError(ValueError):
    """Raised in strict mode when a source row fails the lake's validation rules."""


@dataclass(frozen=True)
class ArchiveRun:
    """Result of a run: one ledger per entity with the keys, ``archive_day`` and ``action`` of every processed row."""

    ledgers: dict[Entity, DataFrame]

    def appended(self, entity: Entity) -> int:
        """Return the number of rows that the run appended to the entity's lake table."""
        return self.ledgers[entity].filter(col("action") == APPENDED).count()

    def daily_summary(self) -> DataFrame:
        """Count the source, present, rejected and appended rows per entity and day."""
        actions = union_all(
            ledger.select(lit(entity.name).alias("entity"), "archive_day", "action")
            for entity, ledger in self.ledgers.items()
        )
        return actions.groupBy("entity", "archive_day").agg(
            F.count("*").alias("source_rows"),
            *(
                count_if(col("action") == name).alias(f"{name}_rows")
                for name in (PRESENT, REJECTED, APPENDED)
            ),
        )


def validate(
    entity: Entity, rows: DataFrame, quarantine: Table, strict: bool = False
) -> DataFrame:
    """Quarantine invalid rows and return the valid ones, with key and creation time marked non-nullable.

    With ``strict``, raise :class:`InvalidRowsError` after quarantining if any row is invalid.
    """
    quarantine_invalid_rows(entity, rows, quarantine)
    if strict and (count := rows.filter(is_invalid(entity)).count()):
        raise InvalidRowsError(
            f"the lake would refuse {count} {entity.name} rows; see the quarantine"
        )
    return require_not_null(rows.filter(~is_invalid(entity)), entity.required)


def quarantine_invalid_rows(
    entity: Entity, rows: DataFrame, quarantine: Table, broadcast: bool = True
) -> None:
    """Write invalid rows in full to the quarantine table, once per key and reason. Idempotent across reruns."""
    invalid_rows = rebalance_for_write(refused(entity, rows))
    count = quarantine.append_new(
        invalid_rows if broadcast else force_shuffle_join(invalid_rows),
        [entity.key, "reason"],
    )
    if count:
        log.warning("quarantined %d %s rows", count, entity.name)


def assign_actions(
    entity: Entity, rows: DataFrame, lake: Table, broadcast: bool = True
) -> DataFrame:
    """Add an ``action`` column: present if the key exists in the lake, else rejected if invalid, else appended.

    Keys are checked across all day partitions, since a copy with a shifted or edited timestamp may be in another one.
    Jobs with many batches disable ``broadcast``, here and in :func:`load`, to avoid collecting keys on the driver.
    """
    action = (
        when(col("_held"), PRESENT)
        .when(is_invalid(entity), REJECTED)
        .otherwise(APPENDED)
    )
    return (
        flag_existing_keys(rows, lake.read(), entity.key, "_held", broadcast)
        .withColumn("action", action)
        .drop("_held")
    )


def load(
    decided: Mapping[Entity, DataFrame],
    lake: TablePair,
    quarantine: TablePair,
    zone: str,
    broadcast: bool = True,
) -> dict[str, int]:
    """Apply the actions from :func:`assign_actions` and return the appended row count per entity.

    Lake tables are written sequentially in the given order, while the quarantine is written concurrently.
    """

    def append_in_order() -> dict[str, int]:
        return {
            entity.name: append_to_lake(
                entity, rows.filter(col("action") == APPENDED), lake[entity], zone
            )
            for entity, rows in decided.items()
        }

    def quarantine_rejected_rows() -> None:
        for entity, rows in decided.items():
            quarantine_invalid_rows(
                entity,
                rows.filter(col("action") == REJECTED),
                quarantine[entity],
                broadcast,
            )

    return run_concurrently(lake.spark, append_in_order, quarantine_rejected_rows)[0]


def load_with_ledgers(
    decided: Mapping[Entity, DataFrame],
    lake: TablePair,
    quarantine: TablePair,
    zone: str,
) -> ArchiveRun:
    """Like :func:`load`, but return ledgers that record the action taken for every row.

    Actions are materialized before they are applied, so a ledger describes exactly what was written,
    even if the source changes during the run.
    """
    materialized = run_concurrently(
        lake.spark,
        *(
            partial(_materialize_actions, entity, rows)
            for entity, rows in decided.items()
        ),
    )
    load(
        {
            entity: rows.select("*", "payload.*")
            for entity, rows in zip(decided, materialized)
        },
        lake,
        quarantine,
        zone,
    )
    return ArchiveRun(
        {entity: rows.drop("payload") for entity, rows in zip(decided, materialized)}
    )


def append_to_lake(entity: Entity, rows: DataFrame, lake: Table, zone: str) -> int:
    """Append valid source rows to a lake table and return the row count."""
    count = lake.append(conform_to_table(entity, rows, lake, zone))
    log.info("archived %d %s rows", count, entity.name)
    return count


def conform_to_table(
    entity: Entity, rows: DataFrame, lake: Table, zone: str, also: Sequence[str] = ()
) -> DataFrame:
    """Convert source rows to the lake table's schema, keeping the extra columns listed in ``also``.

    Missing metadata columns are set to null, so copied rows have no ``seq`` and any CDC change takes precedence.
    A table with no parent to derive the day from can be partitioned by each row's ``own_day``.
    """
    day = col("create_time").cast("date")
    rows = rows.withColumns(
        {"own_day": day, "archive_day": day} if entity is PARENT else {"own_day": day}
    )
    columns = list(dict.fromkeys([*lake.columns, *also]))
    return to_lake(entity, with_metadata_columns(rows, columns), zone).select(columns)


def with_metadata_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add any missing metadata columns listed in ``columns`` as typed nulls."""
    missing_columns = (
        set(METADATA_COLUMNS).intersection(columns).difference(rows.columns)
    )
    return rows.withColumns(
        {name: lit(None).cast(METADATA_COLUMNS[name]) for name in missing_columns}
    )


def with_stored_versions(entity: Entity, rows: DataFrame, lake: Table) -> DataFrame:
    """Set ``seq`` and ``message_id`` on lake rows from the latest CDC change stored for each key.

    Any write that replaces CDC rows must preserve these, or a late-arriving older change would overwrite newer data.
    """
    version_columns = [name for name in MESSAGE_ORDER if name in lake.columns]
    if not version_columns:
        return rows
    cdc_rows = narrow_to(lake.read().filter("seq IS NOT NULL"), rows, entity.key)
    latest_versions = cdc_rows.groupBy(entity.key).agg(
        F.max(struct(*version_columns)).alias("_version")
    )
    return rows.drop(*version_columns).join(
        latest_versions.select(entity.key, "_version.*"), entity.key, "left"
    )


def _materialize_actions(entity: Entity, decided: DataFrame) -> DataFrame:
    """Materialize the ledger columns and payload, omitting the payload of rows already in the lake."""
    ledger_columns = list(
        dict.fromkeys([entity.key, entity.family_key, "archive_day", "action"])
    )
    payload = struct(*(name for name in entity.columns if name not in ledger_columns))
    return materialize(
        decided.select(
            *ledger_columns, when(col("action") != PRESENT, payload).alias("payload")
        )
    )
