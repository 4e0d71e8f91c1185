"""Predefined queries over the parent CDC events in a directory of exported tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeward.changelog import audits, history
from lakeward.entities import PARENT
from lakeward.sources.dataset import Dataset

PAST_MOMENT = datetime(2023, 12, 5)


def cdc_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time snapshot of the parent table."""
    return history.get_state_as_of(
        PARENT, Dataset(spark, data_dir).read("workflow_changes"), PAST_MOMENT
    )


def cdc_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history of every parent, with each version's validity interval."""
    dataset = Dataset(spark, data_dir)
    target = dataset.new_table("history", history.history_schema(PARENT))
    history.write_version_history(PARENT, dataset.read("workflow_changes"), target)
    return target.read()


def cdc_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the changelog to one net insert, update or delete per parent and day."""
    dataset = Dataset(spark, data_dir)
    target = dataset.new_table(
        "net_changes", history.net_change_schema(PARENT), partition_by="day"
    )
    history.write_net_changes(PARENT, dataset.read("workflow_changes"), target)
    return target.read().select(
        PARENT.key,
        "day",
        "net_op",
        "changes",
        "last_seq",
        "workflow_status",
        "update_time",
    )


def cdc_key_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each renamed parent key to the parent's current key."""
    return history.resolve_key_lineage(
        PARENT, Dataset(spark, data_dir).read("workflow_changes")
    )


def cdc_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that are inconsistent with their key's previous state in the log."""
    return audits.find_continuity_violations(
        PARENT, Dataset(spark, data_dir).read("workflow_changes")
    )


def cdc_reconcile_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parents whose state reconstructed from the log differs from the source."""
    dataset = Dataset(spark, data_dir)
    return audits.find_source_mismatches(
        PARENT, dataset.read("workflow_changes"), dataset.read("src_workflow")
    )
