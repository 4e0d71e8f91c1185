"""The storage-independent table interface used by the jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from lakeward.entities import UPDATE_TIME_COLUMN, PARENT, Entity
from lakeward.functions.times import (
    HOUR,
    floor_micros,
    from_wall_micros,
    to_wall_micros,
)
from lakeward.functions.values import all_of
from lakeward.operators.families import join_children_to_parents
from lakeward.operators.joins import filter_by_keys, narrow_to
from lakeward.operators.mapping import require_not_null
from lakeward.plans.ranges import TimeRange
from lakeward.session import materialize


class Table(ABC):
    """A table with a declared schema. Writes are synchronous and assume a single writer at a time."""

    spark: SparkSession
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""

    @abstractmethod
    def append(self, df: DataFrame) -> int:
        """Append rows, matching columns by name, and return the row count. Doesn't check for duplicate keys."""

    @abstractmethod
    def delete(self, keys: DataFrame) -> int:
        """Delete the rows that match ``keys`` on all of its columns and return the number deleted.

        For optimistic locking, the last column of ``keys`` may be the ``update_time`` that each row had when it was
        read (null if it had none). Rows modified since then aren't deleted.
        """

    def replace(self, df: DataFrame, on: Sequence[str]) -> None:
        """Atomically upsert ``df``, replacing all existing rows that match on the ``on`` columns."""
        raise NotImplementedError(
            f"{type(self).__name__} can't replace rows atomically"
        )

    def lookup(
        self, column: str, keys: DataFrame | Iterable[str], columns: Sequence[str] = ()
    ) -> DataFrame:
        """Select ``columns`` (default: all) from rows whose ``column`` is in ``keys``. May re-evaluate ``keys``."""
        return filter_by_keys(self.read(), column, keys).select(
            *columns or self.columns
        )

    def count_by(self, column: str, keys: DataFrame) -> DataFrame:
        """Return the row ``count`` for each of ``keys`` found in ``column``, omitting keys with no rows."""
        keys = keys.toDF(column)
        counts_df = (
            narrow_to(self.read().select(column), keys, column).groupBy(column).count()
        )
        return counts_df.join(keys, column, "left_semi")

    def insert(self, df: DataFrame) -> int:
        """Append rows, matching columns by position, and return the row count."""
        if len(df.columns) != len(self.columns):
            raise ValueError(
                f"the table has {len(self.columns)} columns, but the rows have {len(df.columns)}"
            )
        return self.append(df.toDF(*self.columns))

    def append_new(self, df: DataFrame, on: Sequence[str]) -> int:
        """Append rows whose ``on`` values aren't in the table yet, using null-safe equality. Ignores extra columns."""
        existing_keys_df = self.read().select(
            *(col(name).alias(f"_held_{name}") for name in on)
        )
        join_condition = all_of(
            col(name).eqNullSafe(col(f"_held_{name}")) for name in on
        )
        return self.append(
            df.select(self.columns).join(existing_keys_df, join_condition, "left_anti")
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Return ``df`` in the table's column order. Rejects name or type mismatches and nulls in required columns."""
        if sorted(df.columns) != sorted(self.columns):
            missing = set(self.columns) - set(df.columns)
            unknown = set(df.columns) - set(self.columns)
            raise ValueError(
                f"columns don't match the table: missing {sorted(missing)}, unknown {sorted(unknown)}"
            )
        actual_types = dict(df.dtypes)
        mismatched_columns = [
            field.name
            for field in self.schema
            if actual_types[field.name] != field.dataType.simpleString()
        ]
        if mismatched_columns:
            raise ValueError(
                f"columns {mismatched_columns} don't have the table's types"
            )
        required_columns = [field.name for field in self.schema if not field.nullable]
        return require_not_null(df.select(self.columns), required_columns)

    def _unedited(self, keys: DataFrame) -> DataFrame:
        """Return the key columns for :meth:`delete`, excluding keys whose stored ``update_time`` has changed."""
        if UPDATE_TIME_COLUMN not in keys.columns:
            return keys
        keys_only_df = keys.drop(UPDATE_TIME_COLUMN)
        modified_df = narrow_to(
            self.read().select(keys.columns), keys, keys_only_df.columns[0]
        ).subtract(keys)
        return keys_only_df.join(modified_df, keys_only_df.columns, "left_anti")


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrame], None]) -> int:
    """Call ``write_fn`` on ``df`` and return the number of rows written, without a second scan."""
    observation = Observation()
    write_fn(df.observe(observation, count(lit(1)).alias("rows")))
    return observation.get["rows"]


@dataclass(frozen=True)
class TablePair:
    """A parent table and its child table: a source, a lake or a quarantine."""

    parents: Table
    children: Table

    @property
    def spark(self) -> SparkSession:
        return self.parents.spark

    def __getitem__(self, entity: Entity) -> Table:
        return self.parents if entity is PARENT else self.children

    def rows_in(
        self, entity: Entity, time_range: TimeRange, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return source rows whose parent was created in the time range, adding ``parent_time`` and ``archive_day``.

        Pass ``columns`` to avoid fetching unneeded columns from a database.
        """
        df = self._select(entity, time_range, list(columns) or self[entity].columns)
        return df.withColumn("archive_day", col("parent_time").cast("date"))

    def extract(
        self, entity: Entity, time_range: TimeRange, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Like :meth:`rows_in`, but the result can be reused without querying a database again."""
        return self.read_once(self.rows_in(entity, time_range, columns))

    def extract_apart(
        self, entity: Entity, time_range: TimeRange
    ) -> tuple[DataFrame, DataFrame]:
        """Return the range's materialized keys with ``parent_time`` for planning, and the full rows to join them to.

        The full rows may extend beyond the range. Children are joined to their parents once, without payload columns.
        """
        parents_df = self.parents.read().filter(time_range.holds())
        parent_times_df = materialize(
            parents_df.select(PARENT.key, col("create_time").alias("parent_time"))
        )
        if entity is PARENT:
            return parent_times_df, parents_df
        children_df = self.children.read()
        return (
            materialize(
                join_children_to_parents(
                    children_df, parent_times_df, "parent_time"
                ).select(entity.key, "parent_time")
            ),
            children_df,
        )

    def read_once(self, df: DataFrame) -> DataFrame:
        """Prepare a DataFrame read from this source for reuse. This is a no-op for file-based sources."""
        return df

    def hourly_counts(self, entity: Entity, time_range: TimeRange) -> DataFrame:
        """Return the row ``count`` of :meth:`rows_in` per wall-clock ``hour``, omitting hours with no rows."""
        hour = from_wall_micros(floor_micros(to_wall_micros(col("parent_time")), HOUR))
        return (
            self.rows_in(entity, time_range, [entity.key])
            .groupBy(hour.alias("hour"))
            .count()
        )

    def _select(
        self, entity: Entity, time_range: TimeRange, columns: list[str]
    ) -> DataFrame:
        parents_df = (
            self.parents.read()
            .filter(time_range.holds())
            .withColumn("parent_time", col("create_time"))
        )
        df = (
            parents_df
            if entity is PARENT
            else join_children_to_parents(
                self.children.read(), parents_df, "parent_time"
            )
        )
        return df.select(*columns, "parent_time")
