"""Monitor a change stream: hourly counts, edit sessions, and deletes of rows that are missing or stale in the lake."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, unix_micros, when

from lakeward.entities import BIGINT, BOOLEAN, DATE, INSTANT, PARENT, TEXT, schema_of
from lakeward.functions.times import (
    DEFAULT_ZONE,
    HOUR,
    floor_instant,
    local_day,
    to_micros,
    to_instant,
)
from lakeward.operators.joins import filter_by_keys, skew_join
from lakeward.sources.table import Table
from lakeward.streaming.job import StreamJob, append_if_absent, at_least_batch_min

LATENESS_THRESHOLD = HOUR
SESSION_GAP = timedelta(minutes=30)

_COUNTED_OPS = {"snapshot_reads": "r", "inserts": "c", "updates": "u", "deletes": "d"}

SEEN_CHANGE_SCHEMA = schema_of(seq=BIGINT, hour_start=INSTANT, op=TEXT, is_late=BOOLEAN)
HOURLY_COUNT_SCHEMA = schema_of(
    hour_start=INSTANT,
    **dict.fromkeys([*_COUNTED_OPS, "other_ops", "late_changes"], BIGINT),
)
EDIT_EVENT_SCHEMA = schema_of(
    seq=BIGINT, period=INSTANT, workflow_id=TEXT, committed_at=INSTANT
)
ACTIVITY_SCHEMA = schema_of(
    period=INSTANT,
    workflow_id=TEXT,
    first_change_at=INSTANT,
    last_change_at=INSTANT,
    changes=BIGINT,
    last_seq=BIGINT,
    utc_day=DATE,
)
DELETE_FINDING_SCHEMA = schema_of(
    seq=BIGINT, workflow_id=TEXT, deleted_at=INSTANT, lake_copies=BIGINT, status=TEXT
)


def count_changes(
    changes: DataFrame,
    seen: Table,
    counts: Table,
    lateness_threshold: timedelta = LATENESS_THRESHOLD,
) -> StreamJob:
    """Maintain ``counts`` of distinct changes per UTC hour and operation, plus the number captured late."""
    lag = unix_micros("captured_at") - unix_micros("committed_at")
    hour_start = floor_instant(col("committed_at"), HOUR).alias("hour_start")
    stream = changes.select(
        "seq", hour_start, "op", (lag > to_micros(lateness_threshold)).alias("is_late")
    )
    aggregates = {
        name: count_if(col("op") == op) for name, op in _COUNTED_OPS.items()
    } | {
        "other_ops": count_if(~col("op").isin(*_COUNTED_OPS.values())),
        "late_changes": count_if("is_late"),
    }
    return _maintain_aggregates(stream, seen, counts, ["hour_start"], aggregates)


def track_activity(
    changes: DataFrame, seen: Table, activity: Table, gap: timedelta = SESSION_GAP
) -> StreamJob:
    """Aggregate each parent's inserts and updates into tumbling windows of length ``gap``.

    Two changes in the same window are never more than ``gap`` apart, so :func:`sessionize` needs only these
    aggregates, and even a hot key has just one row per window.
    """
    key = col(f"after.{PARENT.key}")
    stream = changes.filter(col("op").isin("c", "u") & key.isNotNull()).select(
        "seq",
        floor_instant(col("committed_at"), gap).alias("period"),
        key.alias(PARENT.key),
        "committed_at",
    )
    aggregates = {
        "first_change_at": F.min("committed_at"),
        "last_change_at": F.max("committed_at"),
        "changes": count("*"),
        "last_seq": F.max("seq"),
        "utc_day": local_day(col("period"), "UTC"),
    }
    return _maintain_aggregates(
        stream, seen, activity, ["period", PARENT.key], aggregates
    )


def sessionize(activity: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each parent's changes into sessions separated by inactivity longer than ``gap``.

    ``gap`` must match the value passed to :func:`track_activity`.
    """
    parent_window = Window.partitionBy(PARENT.key).orderBy("period")
    idle_micros = unix_micros("first_change_at") - unix_micros(
        F.lag("last_change_at").over(parent_window)
    )
    return (
        activity.withColumn("starts_session", idle_micros > to_micros(gap))
        .withColumn("session", count_if("starts_session").over(parent_window))
        .groupBy(PARENT.key, "session")
        .agg(
            F.min("first_change_at").alias("first_change_at"),
            F.max("last_change_at").alias("last_change_at"),
            F.sum("changes").alias("changes"),
            F.max("last_seq").alias("last_seq"),
        )
        .drop("session")
    )


def audit_deletes(
    changes: DataFrame, lake: Table, findings: Table, zone: str = DEFAULT_ZONE
) -> StreamJob:
    """Record whether the lake has each deleted parent's final version, an outdated version, or no copy at all."""
    key = col(f"before.{PARENT.key}")
    stream = changes.filter((col("op") == "d") & key.isNotNull()).select(
        "seq",
        key.alias(PARENT.key),
        col("committed_at").alias("deleted_at"),
        to_instant(col("before.update_time"), zone).alias("update_time"),
    )

    def process_batch(deletes: DataFrame) -> None:
        # Wrap the timestamp in a struct to make the join null-safe.
        version = struct("update_time").alias("edit")
        lake_copies = filter_by_keys(
            lake.read().select(PARENT.key, version),
            PARENT.key,
            deletes.select(PARENT.key),
        )
        version_counts = lake_copies.groupBy(PARENT.key, "edit").agg(
            count("*").alias("current_copies")
        )
        key_counts = version_counts.groupBy(PARENT.key).agg(
            F.sum("current_copies").alias("lake_copies")
        )

        joined = skew_join(
            deletes.select("*", version), version_counts, [PARENT.key, "edit"], "left"
        )
        deletes_with_counts = skew_join(joined, key_counts, PARENT.key, "left").fillna(
            0, ["lake_copies", "current_copies"]
        )
        status = (
            when(col("lake_copies") == 0, "unarchived")
            .when(col("current_copies") > 0, "archived")
            .otherwise("outdated")
        )
        append_if_absent(
            findings, deletes_with_counts.withColumn("status", status), ["seq"]
        )

    return StreamJob(stream, process_batch)


def _maintain_aggregates(
    stream: DataFrame,
    seen: Table,
    target: Table,
    group_keys: Sequence[str],
    aggregates: Mapping[str, Column],
) -> StreamJob:
    """Append deduplicated changes to ``seen``, then recompute the groups affected by the batch from that table.

    Recomputing rather than incrementing makes replays idempotent. The first group key must be a time column.
    """

    def process_batch(batch: DataFrame) -> None:
        append_if_absent(seen, batch, ["seq"])
        recent_changes = seen.read().filter(at_least_batch_min(batch, group_keys[0]))
        recomputed = recent_changes.groupBy(*group_keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        target.replace(
            recomputed.join(batch.select(*group_keys).distinct(), list(group_keys)),
            on=group_keys,
        )

    return StreamJob(stream, process_batch)
