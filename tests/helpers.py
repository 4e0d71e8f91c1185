"""Helpers for building test rows, collecting results and injecting job failures."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import DataFrame, SparkSession

from lakeward.entities import CHILD, PARENT
from lakeward.functions.times import DEFAULT_ZONE
from lakeward.plans.ranges import TimeRange
from lakeward.sources.table import Table, TablePair

ARCHIVABLE_TIME = "2023-11-09 10:00"

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Disable broadcast joins for the edge-case tables so that their hot keys get salted.
INPUT_SETTINGS = {"typical": {}, "awkward": NO_BROADCAST, "empty": {}}


def at(timestamp: str | None) -> datetime | None:
    return timestamp and datetime.fromisoformat(timestamp)


def between(start: str, end: str) -> TimeRange:
    return TimeRange(at(start), at(end))


def parent(key: str, created: str | None = ARCHIVABLE_TIME, **fields) -> dict:
    return {PARENT.key: key, "create_time": at(created), **fields}


def child(
    key: str, parent_key: str | None, created: str | None = ARCHIVABLE_TIME, **fields
) -> dict:
    return {
        CHILD.key: key,
        CHILD.family_key: parent_key,
        "create_time": at(created),
        **fields,
    }


def archived(row: dict, **changed) -> dict:
    """Return a source row as a previous run would have written it to the lake."""
    zone = ZoneInfo(DEFAULT_ZONE)
    return {
        name: value.replace(tzinfo=zone) if isinstance(value, datetime) else value
        for name, value in (row | changed).items()
    }


def change(
    seq: int,
    op: str,
    before: dict | None = None,
    after: dict | None = None,
    time: str = ARCHIVABLE_TIME,
) -> dict:
    return archived(
        {
            "seq": seq,
            "op": op,
            "committed_at": at(time),
            "before": before,
            "after": after,
        }
    )


def values(source: DataFrame | Table, *columns: str) -> list:
    """Collect the values of one column, or tuples for multiple columns, sorted with nulls first."""
    df = source.read() if isinstance(source, Table) else source
    rows = [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
    return [value for (value,) in rows] if len(columns) == 1 else rows


def keys(tables: TablePair) -> tuple[list[str], list[str]]:
    """Return all parent keys and all child keys, including duplicates."""
    return values(tables.parents, PARENT.key), values(tables.children, CHILD.key)


def list_data_files(table: Table) -> list[str]:
    return sorted(table.read().inputFiles())


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_shuffled_rows(
    spark: SparkSession, job: Callable[[], object], log_dir: Path
) -> int:
    """Count the shuffle records a job writes, using an event log stored in ``log_dir``, which must be empty."""
    return sum(
        map(
            int,
            re.findall(
                r'"Shuffle Records Written":(\d+)',
                _capture_event_log(spark, job, log_dir),
            ),
        )
    )


def count_broadcast_rows(
    spark: SparkSession, job: Callable[[], object], log_dir: Path
) -> int:
    """Count the rows the driver collects for a job's broadcast joins. See :func:`count_shuffled_rows` for ``log_dir``."""
    events = [
        json.loads(line)
        for line in _capture_event_log(spark, job, log_dir).splitlines()
    ]
    accumulator_values = dict(
        update for event in events for update in event.get("accumUpdates", [])
    )
    nodes, accumulator_ids = [
        event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event
    ], set()
    while nodes:
        node = nodes.pop()
        nodes += node["children"]
        if node["nodeName"] == "BroadcastExchange":
            accumulator_ids |= {
                metric["accumulatorId"]
                for metric in node["metrics"]
                if metric["name"] == "number of output rows"
            }
    return sum(
        accumulator_values.get(accumulator_id, 0) for accumulator_id in accumulator_ids
    )


def _capture_event_log(
    spark: SparkSession, job: Callable[[], object], log_dir: Path
) -> str:
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "job", jvm.scala.Option.empty(), log_uri, log_conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        job()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    return (log_dir / "job").read_text()


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def stopped_at(target: object, method: str) -> Iterator[None]:
    """Simulate a crash by patching ``method`` to raise, and assert that the job in the block fails there."""
    with mock.patch.object(
        target, method, side_effect=OSError("stopped")
    ), pytest.raises(Exception, match="stopped"):
        yield
