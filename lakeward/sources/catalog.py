"""Spark catalog tables and helpers for querying them with SQL."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from lakeward.functions.values import all_of
from lakeward.operators.joins import skew_join
from lakeward.session import absolute_path, materialize
from lakeward.sources.table import Table, write_and_count


class CatalogTable(Table):
    """An existing catalog table.

    Reading and appending work for any table. Deleting and replacing use ``MERGE``, which needs a table
    format that supports it, such as Apache Iceberg or Delta Lake.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.name = spark, name
        self.schema = spark.table(name).schema

    @classmethod
    def register(
        cls, spark: SparkSession, name: str, schema: StructType, path: str | None = None
    ) -> CatalogTable:
        """Register the Parquet data at ``path`` as an external table, or create an empty table if no path is given."""
        spark.catalog.createTable(
            name,
            path=path and absolute_path(spark, path),
            source="parquet",
            schema=schema,
        )
        return cls(spark, name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, df: DataFrame) -> int:
        return write_and_count(
            self.conform(df),
            lambda observed_df: observed_df.write.insertInto(self.name),
        )

    def delete(self, keys: DataFrame) -> int:
        keys = materialize(self._unedited(keys).distinct())
        deleted_count = skew_join(
            self.read().select(keys.columns), keys, keys.columns, "left_semi"
        ).count()
        keys.alias("change").mergeInto(
            self.name, self._matches(keys.columns)
        ).whenMatched().delete().merge()
        return deleted_count

    def replace(self, df: DataFrame, on: Sequence[str]) -> None:
        """Upsert with a single ``MERGE``: delete markers match all rows for a key, and new rows are always inserted."""
        df = materialize(self.conform(df))
        deletes_df = df.select(*on).distinct().withColumn("_is_removal", lit(True))
        changes_df = df.withColumn("_is_removal", lit(False)).unionByName(
            deletes_df, allowMissingColumns=True
        )
        is_removal = col("change._is_removal")
        (
            changes_df.alias("change")
            .mergeInto(self.name, is_removal & self._matches(on))
            .whenMatched()
            .delete()
            .whenNotMatched(~is_removal)
            .insert({name: col(f"change.{name}") for name in self.columns})
            .merge()
        )

    def _matches(self, on: Sequence[str]) -> Column:
        return all_of(
            col(f"{self.name}.{name}") == col(f"change.{name}") for name in on
        )


def create_database(spark: SparkSession, location: str) -> str:
    """Create a uniquely named database in the session catalog and return its qualified name."""
    name = f"spark_catalog.lakeward_{uuid.uuid4().hex}"
    escaped_location = (
        absolute_path(spark, location).replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(f"CREATE DATABASE {name} LOCATION '{escaped_location}'")
    return name


def run_sql(
    spark: SparkSession,
    statement: str,
    parameters: Mapping[str, object] | None = None,
    views: Mapping[str, str | DataFrame] | None = None,
) -> DataFrame:
    """Register each of ``views`` (a DataFrame or SQL query) as a temporary view, then run the statement.

    All queries share the named ``parameters`` (``:name``), which are bound as values and never interpolated.
    """
    sql_args = dict(parameters or {})
    for name, view in (views or {}).items():
        (
            spark.sql(view, args=sql_args) if isinstance(view, str) else view
        ).createOrReplaceTempView(name)
    return spark.sql(statement, args=sql_args)
