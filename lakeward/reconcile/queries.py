"""Predefined queries for reconciling the lake with the source over a directory of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakeward.entities import CHILD, CHILDREN_FIRST, PARENT, Entity
from lakeward.functions.times import DEFAULT_ZONE
from lakeward.operators.joins import union_all
from lakeward.reconcile import audits
from lakeward.sources.dataset import AS_OF, HISTORY, Dataset


def reconcile_column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null, empty and distinct counts and maximum length for each child text column in the source and lake."""
    return union_all(
        audits.profile_columns(df, CHILD.text_columns).select(
            lit(side).alias("side"), "*"
        )
        for side, df in zip(
            ("source", "lake"), _read_source_and_lake(CHILD, spark, data_dir)
        )
    )


def zone_shift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source days whose parents or children were archived with timestamps shifted by whole hours."""
    return union_all(
        audits.find_timezone_shifts(
            entity, *_read_source_and_lake(entity, spark, data_dir)
        )
        for entity in CHILDREN_FIRST
    )


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned child rows in the source and the lake."""
    dataset = Dataset(spark, data_dir)
    return audits.audit_orphans(dataset.source, dataset.lake)


def early_delete_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived families with rows deleted from the source before their retention period ended."""
    dataset = Dataset(spark, data_dir)
    return audits.find_early_deletes(dataset.source, dataset.lake, AS_OF)


def _read_source_and_lake(
    entity: Entity, spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    return dataset.source[entity].read(), dataset.lake[entity].read()
