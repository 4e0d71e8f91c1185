"""Process the parent and child streams together, so that children are partitioned and published with their parent."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, ifnull, lit, struct
from pyspark.sql.types import StructType

from lakeward.archive.loading import conform_to_table
from lakeward.changelog.messages import REJECTED_MESSAGE_SCHEMA, parse_messages
from lakeward.changelog.rows import AFTER_KIND_BY_OP, get_after_images
from lakeward.entities import (
    BIGINT,
    CHILD,
    DATE,
    MESSAGE_ORDER,
    PARENT,
    TEXT,
    Entity,
    schema_of,
)
from lakeward.functions.times import DEFAULT_ZONE
from lakeward.operators.copies import get_latest_records
from lakeward.operators.families import as_foreign_key, with_parent_days
from lakeward.operators.joins import filter_by_keys, skew_join
from lakeward.operators.mapping import is_invalid, refused
from lakeward.session import materialize
from lakeward.sources.table import Table, TablePair
from lakeward.streaming.capture import (
    archivable_messages,
    archive_schema,
    message_archive_schema,
    rejected_image_schema,
)
from lakeward.streaming.ingest import quarantine_messages
from lakeward.streaming.job import (
    StreamJob,
    append_if_absent,
    filter_newer_versions,
    upsert,
)

PARENT_DAY_SCHEMA = schema_of(workflow_id=TEXT, seq=BIGINT, archive_day=DATE)
PARTITIONED_CHILD_SCHEMA = schema_of(
    id=TEXT, workflow_id_id=TEXT, seq=BIGINT, message_id=BIGINT, archive_day=DATE
)
HANDOVER_SCHEMA = schema_of(parent_seq=BIGINT, child_seq=BIGINT)

BEFORE_ANY_CHANGE = -(2**63)
AFTER_ANY_MESSAGE = 2**63 - 1


def partition_children_by_parent_day(
    changes: DataFrame, messages: DataFrame, parent_days: Table, child_table: Table
) -> StreamJob:
    """Upsert streamed children into ``child_table``, partitioned by the creation day of the latest parent version.

    A child that arrives before its parent is stored with a null day and never expires. Whenever a parent
    arrives or its day changes, its children are moved to the matching partition.
    """
    child_columns = [CHILD.key, CHILD.family_key, *MESSAGE_ORDER]
    archive_day = col("create_time").cast("date").alias("archive_day")
    stream = _multiplex_streams(
        get_after_images(PARENT, changes).select(PARENT.key, "seq", archive_day),
        parse_messages(CHILD, messages)
        .filter(col("op").isin(*AFTER_KIND_BY_OP))
        .select(child_columns),
    )

    def process_batch(batch: DataFrame) -> None:
        parents, children = _demultiplex_batch(batch)
        upsert(parent_days, parents, PARENT.key)

        current_days = as_foreign_key(parent_days.read().drop("seq"))
        batch_parent_days = filter_by_keys(
            current_days, CHILD.family_key, parents.select(PARENT.key)
        ).toDF(CHILD.family_key, "current_day")
        affected_children = skew_join(
            child_table.read(), batch_parent_days, CHILD.family_key, spread=CHILD.key
        )
        children_to_move = affected_children.filter(
            "NOT archive_day <=> current_day"
        ).select(child_columns)
        newer_children = filter_newer_versions(
            child_table, children, CHILD.key, MESSAGE_ORDER
        )
        updates = get_latest_records(
            newer_children.unionByName(children_to_move), [CHILD.key], MESSAGE_ORDER
        )
        child_table.replace(
            skew_join(
                updates, current_days, CHILD.family_key, "left", spread=CHILD.key
            ),
            on=[CHILD.key],
        )

    return StreamJob(stream, process_batch)


@dataclass(frozen=True)
class LiveBackfill:
    """Snapshot a live source, then consume its change streams from the log positions where the snapshot started.

    *No missed changes:* the log positions are saved to ``handover`` before the first row is read, and every later
    change is applied on top of the snapshot. A snapshot row uses that position as its ``seq``, or its own
    ``read_seq`` if the source reports the position at which the row was read. This prevents changes that the row
    already reflects from overwriting it.

    *Parent-child consistency:* a parent is written to the lake only after all its children known at that point, even
    if the job is interrupted. Children whose parent has not arrived are buffered in ``waiting``, with all their
    versions. Invalid rows go to ``quarantine`` and malformed messages to ``refused_messages``.
    """

    lake: TablePair
    waiting: Table
    handover: Table
    quarantine: TablePair
    refused_messages: Table
    zone: str = DEFAULT_ZONE

    @classmethod
    def create(
        cls, open_table: Callable[..., Table], zone: str = DEFAULT_ZONE
    ) -> LiveBackfill:
        """Create the job, opening each table with ``open_table(name, schema, partition_by=None)``."""

        def open_daily_table(name: str, schema: StructType) -> Table:
            return open_table(name, schema_of(schema, archive_day=DATE), "archive_day")

        return cls(
            lake=TablePair(
                open_daily_table("parents", archive_schema(PARENT)),
                open_daily_table("children", message_archive_schema(CHILD)),
            ),
            waiting=open_table("waiting", message_archive_schema(CHILD)),
            handover=open_table("handover", HANDOVER_SCHEMA),
            quarantine=TablePair(
                *(
                    open_table(f"refused_{entity.name}", rejected_image_schema(entity))
                    for entity in (PARENT, CHILD)
                )
            ),
            refused_messages=open_table("refused_messages", REJECTED_MESSAGE_SCHEMA),
            zone=zone,
        )

    def copy(
        self,
        source: TablePair,
        existing_changes: DataFrame,
        existing_messages: DataFrame,
    ) -> None:
        """Save both log positions, unless a previous attempt already did, then snapshot both tables."""
        if self.handover.read().isEmpty():
            logs = {
                "parent_seq": existing_changes,
                "child_seq": parse_messages(CHILD, existing_messages),
            }
            end_positions = (
                ifnull(log.agg(F.max("seq")).scalar(), lit(BEFORE_ANY_CHANGE)).alias(
                    name
                )
                for name, log in logs.items()
            )
            self.handover.append(
                self.handover.spark.range(0, 1, 1, 1).select(*end_positions)
            )
        parent_seq, child_seq = self._positions()
        # Read parents first so that the child snapshot includes all children those parents had when read.
        parents = source.read_once(_as_read(source.parents.read(), parent_seq))
        children = source.read_once(_as_read(source.children.read(), child_seq))
        self._publish(
            self._admit(PARENT, parents, self.lake.parents),
            self._admit(CHILD, children, self.waiting),
        )

    def follow(self, changes: DataFrame, messages: DataFrame) -> StreamJob:
        """Return a job that applies all changes after the saved log positions. Deletes are ignored."""
        parent_seq, child_seq = self._positions()
        stream = _multiplex_streams(
            get_after_images(PARENT, changes).filter(col("seq") > parent_seq),
            archivable_messages(CHILD, messages, self.zone).filter(
                col("seq").isNull() | (col("seq") > child_seq)
            ),
        )

        def process_batch(batch: DataFrame) -> None:
            parents, children = _demultiplex_batch(batch)
            quarantine_messages(children, self.refused_messages)
            valid_children = conform_to_table(
                CHILD, children.filter("reason IS NULL"), self.waiting, self.zone
            )
            self._publish(
                self._admit(PARENT, parents, self.lake.parents), valid_children
            )

        return StreamJob(stream, process_batch)

    def rows(self, entity: Entity) -> DataFrame:
        """Return the latest version of each key in the lake schema, with its ``seq`` and an ``is_waiting`` flag."""
        rows = (
            self.lake[entity]
            .read()
            .drop("archive_day")
            .withColumn("is_waiting", lit(False))
        )
        if entity is CHILD:
            waiting = self.waiting.read().withColumn("is_waiting", lit(True))
            rows = get_latest_records(
                rows.unionByName(waiting), [CHILD.key], MESSAGE_ORDER
            ).drop("message_id")
        return rows

    def _publish(self, parents: DataFrame, children: DataFrame) -> None:
        """Write children before their parents. Each write is idempotent."""
        parents = materialize(
            filter_newer_versions(self.lake.parents, parents, PARENT.key, ["seq"])
        )
        incoming_parent_keys = as_foreign_key(parents.select(PARENT.key))
        children = children.unionByName(
            self.waiting.lookup(CHILD.family_key, incoming_parent_keys)
        )
        day_columns = [PARENT.key, "seq", "archive_day"]
        existing_parents = self.lake.parents.lookup(
            PARENT.key, children.select(CHILD.family_key), day_columns
        )
        parent_days = get_latest_records(
            existing_parents.union(parents.select(day_columns)), [PARENT.key], ["seq"]
        )
        children_with_days = materialize(with_parent_days(children, parent_days))

        upsert(
            self.lake.children,
            children_with_days.filter("archive_day IS NOT NULL"),
            CHILD.key,
            MESSAGE_ORDER,
        )
        append_if_absent(
            self.waiting,
            children_with_days.filter("archive_day IS NULL"),
            [*MESSAGE_ORDER, CHILD.key],
            may_repeat=False,
        )
        self.waiting.delete(incoming_parent_keys)
        self.lake.parents.replace(parents, on=[PARENT.key])

    def _positions(self) -> tuple[int, int]:
        positions = self.handover.read().first()
        if positions is None:
            raise RuntimeError(
                "the source must be copied before its changes are followed"
            )
        return positions.parent_seq, positions.child_seq

    def _admit(self, entity: Entity, rows: DataFrame, table: Table) -> DataFrame:
        """Quarantine invalid rows and return the valid rows conformed to the schema of ``table``."""
        append_if_absent(
            self.quarantine[entity],
            refused(entity, rows),
            ["seq", entity.key, "reason"],
        )
        return conform_to_table(
            entity, rows.filter(~is_invalid(entity)), table, self.zone
        )


def _as_read(rows: DataFrame, position: int) -> DataFrame:
    """Assign snapshot rows a version that sorts after every change they are known to reflect."""
    seq = lit(position).cast("bigint")
    seq = greatest("read_seq", seq) if "read_seq" in rows.columns else seq
    return rows.withColumns({"seq": seq, "message_id": lit(AFTER_ANY_MESSAGE)})


def _multiplex_streams(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Union the two streams so that they share a checkpoint and a single writer."""
    return parents.select(struct("*").alias("parent")).unionByName(
        children.select(struct("*").alias("child")), allowMissingColumns=True
    )


def _demultiplex_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    return batch.filter("parent IS NOT NULL").select("parent.*"), batch.filter(
        "child IS NOT NULL"
    ).select("child.*")
