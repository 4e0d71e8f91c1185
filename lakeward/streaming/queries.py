"""Preconfigured streaming queries: each processes a dataset's available changes and returns the final table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakeward.changelog.messages import REJECTED_MESSAGE_SCHEMA
from lakeward.changelog.rows import to_changelog_rows, filter_changelog, is_not_delete
from lakeward.entities import (
    BIGINT,
    CHILD,
    CHILDREN_FIRST,
    PARENT,
    TEXT,
    WALL_TIME,
    schema_of,
)
from lakeward.functions.times import DEFAULT_ZONE, to_instant, wall_time_literal
from lakeward.maintenance.layout import partition_by_archive_day
from lakeward.operators.families import family_key
from lakeward.operators.joins import union_all
from lakeward.operators.mapping import is_invalid, select_with_entity_label
from lakeward.plans.ranges import RETENTION_DAYS, age_cutoff
from lakeward.session import materialize
from lakeward.sources.dataset import AS_OF, Dataset
from lakeward.sources.table import Table, TablePair
from lakeward.streaming import capture, families, ingest, monitors
from lakeward.streaming.job import drain_to_files

COPY_BEGAN = datetime(2023, 12, 5)


def changelog_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every child message with an ``is_valid`` flag, parsing valid messages into typed changes."""
    dataset = Dataset(spark, data_dir)
    parsed = dataset.new_table("changes", ingest.parsed_message_schema(CHILD))
    quarantine = dataset.new_table("refused", REJECTED_MESSAGE_SCHEMA)
    ingest.ingest_messages(
        CHILD, dataset.stream("result_messages"), parsed, quarantine
    ).drain(dataset.checkpoint)

    valid = parsed.read().select(
        "message_id", lit(True).alias("is_valid"), "seq", "op", *CHILD.columns
    )
    invalid = quarantine.read().select("message_id", lit(False).alias("is_valid"))
    return valid.unionByName(invalid, allowMissingColumns=True)


def to_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert parent changes to changelog rows tagged insert, update-before, update-after or delete."""
    dataset = Dataset(spark, data_dir)
    return drain_to_files(
        _read_changelog_stream(dataset),
        dataset.scratch("changelog"),
        dataset.checkpoint,
    )


def suppress_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parent changelog rows, excluding deletes."""
    dataset = Dataset(spark, data_dir)
    non_deletes = filter_changelog(_read_changelog_stream(dataset), is_not_delete())
    return drain_to_files(non_deletes, dataset.scratch("changelog"), dataset.checkpoint)


def custom_change_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply two changelog filters independently: one drops all deletes, the other only deletes of expired parents."""
    dataset = Dataset(spark, data_dir)
    within_retention = col("create_time") >= wall_time_literal(
        age_cutoff(AS_OF, RETENTION_DAYS)
    )
    predicates = {
        "no_deletes": is_not_delete(),
        "no_expired_deletes": is_not_delete() | within_retention,
    }
    schema = schema_of(
        filter_name=TEXT, seq=BIGINT, kind=TEXT, workflow_id=TEXT, create_time=WALL_TIME
    )
    target = dataset.new_table("passed", schema)
    ingest.ingest_filtered_changes(
        PARENT, dataset.stream("workflow_changes"), predicates, target
    ).drain(dataset.checkpoint)
    return target.read()


def materialize_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mirror of the parent table from its changes, with deletes applied."""
    return capture.get_live_rows(_build_mirror_table(Dataset(spark, data_dir)))


def cdc_soft_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every parent in the change stream with a soft-delete flag and deletion timestamp."""
    return capture.with_deletion_status(_build_mirror_table(Dataset(spark, data_dir)))


def cdc_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the latest version of every parent in the change stream to a new lake table."""
    dataset = Dataset(spark, data_dir)
    return _archive_parents(
        dataset, dataset.daily_table("parents", capture.archive_schema(PARENT))
    )


def stream_upsert_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the changes into a copy of the existing parent archive, partitioned by day."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.daily_table("parents", capture.archive_schema(PARENT))
    partition_by_archive_day(PARENT, dataset.lake, lake)
    return _archive_parents(dataset, lake)


def cdc_archive_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the latest version of every child in the raw messages to a new lake table."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.daily_table(
        "children", capture.message_archive_schema(CHILD), "own_day"
    )
    quarantine = dataset.new_table("refused", REJECTED_MESSAGE_SCHEMA)
    capture.archive_messages(
        CHILD, dataset.stream("result_messages"), lake, quarantine
    ).drain(dataset.checkpoint)
    return lake.read().drop("message_id", "own_day")


def stream_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly change counts by operation, plus the number captured late."""
    dataset = Dataset(spark, data_dir)
    seen = dataset.new_table("seen", monitors.SEEN_CHANGE_SCHEMA)
    counts = dataset.new_table("counts", monitors.HOURLY_COUNT_SCHEMA)
    monitors.count_changes(dataset.stream("workflow_changes"), seen, counts).drain(
        dataset.checkpoint
    )
    return counts.read()


def stream_change_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each parent's inserts and updates into sessions."""
    dataset = Dataset(spark, data_dir)
    seen = dataset.new_table("seen", monitors.EDIT_EVENT_SCHEMA)
    activity = dataset.daily_table("activity", monitors.ACTIVITY_SCHEMA, "utc_day")
    monitors.track_activity(dataset.stream("workflow_changes"), seen, activity).drain(
        dataset.checkpoint
    )
    return monitors.sessionize(activity.read())


def stream_delete_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each parent delete, whether the lake had an up-to-date copy of the row."""
    dataset = Dataset(spark, data_dir)
    findings = dataset.new_table("findings", monitors.DELETE_FINDING_SCHEMA)
    monitors.audit_deletes(
        dataset.stream("workflow_changes"), dataset.lake.parents, findings
    ).drain(dataset.checkpoint)
    return findings.read()


def stream_children_by_parent_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed child with the creation day of its streamed parent."""
    dataset = Dataset(spark, data_dir)
    parent_days = dataset.daily_table("days", families.PARENT_DAY_SCHEMA)
    child_table = dataset.daily_table("filed", families.PARTITIONED_CHILD_SCHEMA)
    streams = dataset.stream("workflow_changes"), dataset.stream("result_messages")
    families.partition_children_by_parent_day(*streams, parent_days, child_table).drain(
        dataset.checkpoint
    )
    return child_table.read().drop("message_id")


def _read_changelog_stream(dataset: Dataset) -> DataFrame:
    return to_changelog_rows(PARENT, dataset.stream("workflow_changes")).select(
        "seq", "kind", *PARENT.columns
    )


def _build_mirror_table(dataset: Dataset) -> Table:
    mirror = dataset.daily_table("mirror", capture.mirror_schema(PARENT), "own_day")
    capture.mirror_changes(PARENT, dataset.stream("workflow_changes"), mirror).drain(
        dataset.checkpoint
    )
    return mirror


def _archive_parents(dataset: Dataset, lake: Table) -> DataFrame:
    quarantine = dataset.new_table("refused", capture.rejected_image_schema(PARENT))
    capture.archive_changes(
        PARENT, dataset.stream("workflow_changes"), lake, quarantine
    ).drain(dataset.checkpoint)
    return lake.read().drop("archive_day")
