"""A directory of exported tables that any job can run against without modifying it."""

from __future__ import annotations

from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeward.entities import (
    BIGINT,
    CHILD,
    COPY_LOG_SCHEMA,
    DATE,
    MESSAGE_SCHEMA,
    PARENT,
    QUARANTINE_LOG_SCHEMA,
    REQUEST_SCHEMA,
    schema_of,
)
from lakeward.plans.ranges import TimeRange
from lakeward.session import scratch_path
from lakeward.sources.parquet import ParquetTable, escape_glob
from lakeward.sources.streams import file_stream
from lakeward.sources.table import TablePair

SCHEMAS = {
    "src_workflow": PARENT.schema,
    "src_result": CHILD.schema,
    "lake_workflows": PARENT.lake_schema,
    "lake_results": CHILD.lake_schema,
    "workflow_changes": PARENT.change_schema,
    "result_messages": MESSAGE_SCHEMA,
    "requested_keys": REQUEST_SCHEMA,
    "copy_log": COPY_LOG_SCHEMA,
    "quarantine_log": QUARANTINE_LOG_SCHEMA,
    "scanned_workflow": schema_of(PARENT.schema, read_seq=BIGINT),
    "scanned_result": schema_of(CHILD.schema, read_seq=BIGINT),
}

# The as-of date, time ranges and worker count used by the predefined queries.
AS_OF = date(2023, 12, 10)
HISTORY = TimeRange.of_dates(date(2022, 4, 5), AS_OF)
PURGE_RANGE = TimeRange(datetime(2023, 11, 20, 17, 8), datetime(2023, 12, 1))
WORKERS = 7


class Dataset:
    """The exported tables at ``<folder>/<name>.parquet``. All writes go to a private scratch directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read an exported table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            escape_glob(self.location(name))
        )

    def stream(self, name: str) -> DataFrame:
        """Read an exported table as a stream. The braces make the path a glob, required to stream a single file."""
        return file_stream(
            self.spark, f"{escape_glob(self.folder)}/{{{name}.parquet}}", SCHEMAS[name]
        )

    def scratch(self, name: str) -> str:
        return f"{self._work_area}/{name}"

    def new_table(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> ParquetTable:
        return ParquetTable(self.spark, self.scratch(name), schema, partition_by)

    def daily_table(
        self, name: str, schema: StructType, date_column: str = "archive_day"
    ) -> ParquetTable:
        """Create a table partitioned by ``date_column``, adding that column if it is missing from ``schema``."""
        return self.new_table(
            name,
            (
                schema
                if date_column in schema.names
                else schema_of(schema, **{date_column: DATE})
            ),
            date_column,
        )

    def clone(self, name: str, schema: StructType | None = None) -> ParquetTable:
        """Create a writable clone of an exported table. Any extra columns in ``schema`` are initially null."""
        return ParquetTable(
            self.spark,
            self.scratch(name),
            schema or SCHEMAS[name],
            clone_of=self.location(name),
        )

    @property
    def checkpoint(self) -> str:
        return self.scratch("checkpoint")

    @cached_property
    def source(self) -> TablePair:
        return TablePair(self.clone("src_workflow"), self.clone("src_result"))

    @cached_property
    def lake(self) -> TablePair:
        return TablePair(self.clone("lake_workflows"), self.clone("lake_results"))

    @cached_property
    def empty_lake(self) -> TablePair:
        """An empty lake, partitioned by the parent's creation date."""
        return TablePair(
            *(
                self.daily_table(f"archived_{entity.name}", entity.lake_schema)
                for entity in (PARENT, CHILD)
            )
        )

    @cached_property
    def quarantine(self) -> TablePair:
        parents, children = (
            self.new_table(f"refused_{entity.name}", entity.quarantine_schema)
            for entity in (PARENT, CHILD)
        )
        return TablePair(parents, children)

    @cached_property
    def _work_area(self) -> str:
        return scratch_path(self.spark)
