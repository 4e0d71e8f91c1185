"""Definitions of the two lifecycle-managed tables: workflows (parents) and their results (children).

A parent and its children form a *family*, which is archived and purged as a unit based on the
parent's creation time. The *source* stores wall-clock times (``timestamp_ntz``); the *lake* stores
instants (``timestamp``).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
WALL_TIME = TimestampNTZType()
INSTANT = TimestampType()


def schema_of(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if given, followed by ``columns`` as nullable fields."""
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


@dataclass(frozen=True, eq=False)
class Entity:
    """A source table definition and its mapping to the lake schema.

    ``family_key`` is the column holding the parent's key: the primary key of a parent, the foreign key of a child.
    ``renamed`` maps source to lake column names; ``rounded`` lists double columns stored as integers in the lake.
    """

    name: str
    key: str
    family_key: str
    schema: StructType
    renamed: Mapping[str, str] = field(default_factory=dict)
    rounded: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> tuple[str, ...]:
        """Columns that are non-nullable in the lake."""
        return (self.key, "create_time")

    @property
    def time_columns(self) -> list[str]:
        return [column.name for column in self.schema if column.dataType == WALL_TIME]

    @property
    def text_columns(self) -> list[str]:
        return [column.name for column in self.schema if column.dataType == TEXT]

    @property
    def lake_columns(self) -> list[str]:
        return [self.renamed.get(name, name) for name in self.columns]

    @property
    def lake_schema(self) -> StructType:
        type_overrides = dict.fromkeys(self.time_columns, INSTANT) | dict.fromkeys(
            self.rounded, INT
        )
        return StructType(
            [
                StructField(
                    lake_name,
                    type_overrides.get(column.name, column.dataType),
                    column.name not in self.required,
                )
                for column, lake_name in zip(self.schema, self.lake_columns)
            ]
        )

    @property
    def quarantine_schema(self) -> StructType:
        """Schema of a quarantined row: all source columns plus the rejection reason."""
        return schema_of(self.schema, reason=TEXT)

    @property
    def change_schema(self) -> StructType:
        """Schema of a CDC event, including its source log position and the before and after row images."""
        return schema_of(
            seq=BIGINT,
            op=TEXT,
            committed_at=INSTANT,
            captured_at=INSTANT,
            before=self.schema,
            after=self.schema,
        )


# Column names, order and types of the operational workflow table.
PARENT = Entity(
    name="parent",
    key="workflow_id",
    family_key="workflow_id",
    schema=schema_of(
        workflow_id=TEXT,
        workflow_type=TEXT,
        workflow_name=TEXT,
        user=TEXT,
        workflow_input=TEXT,
        workflow_output=TEXT,
        log=TEXT,
        workflow_status=TEXT,
        priority=INT,
        tag=TEXT,
        create_time=WALL_TIME,
        update_time=WALL_TIME,
        batch_id_id=TEXT,
        hook=TEXT,
        device=TEXT,
        tos_id=TEXT,
        device_num=INT,
        data_source=TEXT,
        category=TEXT,
        upload_ttl=DOUBLE,
        bag_nums=INT,
        metric=TEXT,
    ),
    renamed={"tag": "_tag"},
    rounded=("upload_ttl",),
)

# Column names, order and types of the operational result table.
CHILD = Entity(
    name="child",
    key="id",
    family_key="workflow_id_id",
    schema=schema_of(
        id=TEXT,
        input_md5=TEXT,
        output_md5=TEXT,
        log=TEXT,
        metric=TEXT,
        create_time=WALL_TIME,
        update_time=WALL_TIME,
        workflow_id_id=TEXT,
        error_details=TEXT,
        error_stage=TEXT,
        error_type=TEXT,
    ),
)

# Archive and purge jobs process the parent last, so a processed parent implies its whole family is complete.
CHILDREN_FIRST = (CHILD, PARENT)

# The source sets this column on every update, for both entities.
UPDATE_TIME_COLUMN = "update_time"

# Optional metadata columns of a lake table: the parent's day and the CDC event that wrote the row.
METADATA_COLUMNS = {"seq": BIGINT, "message_id": BIGINT, "archive_day": DATE}
MESSAGE_ORDER = ("seq", "message_id")

MESSAGE_SCHEMA = schema_of(message_id=BIGINT, received_at=INSTANT, payload=TEXT)
REQUEST_SCHEMA = schema_of(request_id=BIGINT, workflow_id=TEXT)
QUARANTINE_LOG_SCHEMA = schema_of(
    entry_id=BIGINT, entity=TEXT, row_key=TEXT, rule=TEXT, quarantined_at=INSTANT
)
JOURNAL_SCHEMA = schema_of(workflow_id=TEXT, create_time=WALL_TIME)
COPY_LOG_SCHEMA = schema_of(
    log_id=BIGINT,
    entity=TEXT,
    slice_start=WALL_TIME,
    slice_end=WALL_TIME,
    attempt=INT,
    outcome=TEXT,
    logged_at=WALL_TIME,
)
