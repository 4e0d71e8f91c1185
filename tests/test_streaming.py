"""Tests that streaming results are independent of ordering, batching, redeliveries, replays and restarts."""

from __future__ import annotations

import json
import random
from dataclasses import replace
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from lakeward.archive.backfill import backfill
from lakeward.changelog.messages import REJECTED_MESSAGE_SCHEMA
from lakeward.entities import CHILD, PARENT
from lakeward.sources.dataset import HISTORY, SCHEMAS, Dataset
from lakeward.sources.parquet import ParquetTable
from lakeward.sources.streams import file_stream
from lakeward.streaming import capture, expected, families, ingest, monitors, queries
from lakeward.streaming.job import StreamJob
from tests.comparison import assert_matches_sql, to_multiset
from tests.helpers import (
    ARCHIVABLE_TIME,
    archived,
    at,
    change,
    child,
    list_data_files,
    keys,
    parent,
    stopped_at,
    values,
)

STATEFUL_QUERIES = """
    changelog_source custom_change_filter materialize_changelog cdc_soft_delete cdc_archive stream_upsert_sink
    cdc_archive_children stream_change_counts stream_change_sessions stream_delete_guard
    stream_children_by_parent_day
""".split()


class StreamInputDirectory:
    """A file stream source directory where tests write rows of an exported table, one Parquet file at a time."""

    def __init__(self, spark, folder: Path, table: str) -> None:
        self.folder = folder / table
        self.schema = to_arrow_schema(SCHEMAS[table])
        self.numbers = count()
        self.folder.mkdir()
        self.stream = file_stream(
            spark, str(self.folder), SCHEMAS[table], files_per_batch=1
        )

    def deliver(self, *rows: dict) -> None:
        pq.write_table(
            pa.Table.from_pylist(list(rows), self.schema),
            self.folder / f"{next(self.numbers)}.parquet",
        )


@pytest.fixture
def changes(spark, tmp_path):
    return StreamInputDirectory(spark, tmp_path, "workflow_changes")


@pytest.fixture
def messages(spark, tmp_path):
    return StreamInputDirectory(spark, tmp_path, "result_messages")


def make_insert_message(seq: int, child_id: str, parent_id: str, **fields) -> dict:
    """Build a synthetic raw CDC insert message for a child row."""
    after_image = {
        "id": child_id,
        "workflow_id_id": parent_id,
        "create_time": 0,
        **fields,
    }
    payload = json.dumps({"seq": seq, "op": "c", "after": after_image})
    return archived(
        {"message_id": seq, "received_at": at(ARCHIVABLE_TIME), "payload": payload}
    )


@pytest.fixture
def erratic_streams(awkward_folder, changes, messages, monkeypatch):
    """Deliver rows in three random batches, restarting after each and applying the second batch twice."""
    input_dirs = {"workflow_changes": changes, "result_messages": messages}
    rows_by_table = {
        table: pq.read_table(f"{awkward_folder}/{table}.parquet").to_pylist()
        for table in input_dirs
    }
    for rows in rows_by_table.values():
        random.Random(2).shuffle(rows)
    original_drain = StreamJob.drain

    def drain_in_batches(job: StreamJob, checkpoint: str) -> None:
        replay_job = replace(
            job, apply=lambda batch_df: [job.apply(batch_df) for _ in range(2)]
        )
        for batch_index, current_job in enumerate([job, replay_job, job]):
            for table, input_dir in input_dirs.items():
                input_dir.deliver(*rows_by_table[table][batch_index::3])
            original_drain(current_job, checkpoint)

    monkeypatch.setattr(Dataset, "stream", lambda _, table: input_dirs[table].stream)
    monkeypatch.setattr(StreamJob, "drain", drain_in_batches)


@pytest.mark.parametrize("name", STATEFUL_QUERIES)
def test_result_is_unaffected_by_reordering_restarts_and_replays(
    spark, awkward_folder, erratic_streams, name
):
    assert_matches_sql(
        getattr(queries, name)(spark, awkward_folder),
        awkward_folder,
        getattr(expected, name.upper()),
    )


def test_batch_writes_children_to_parent_partition_and_preserves_other_partitions(
    make_dataset, messages
):
    source_tables = {
        "src_workflow": [parent("p"), parent("q", "2023-10-01")],
        "src_result": [child(k, k) for k in "pq"],
    }
    data = make_dataset(**source_tables)
    lake = data.empty_lake
    quarantine = data.new_table("refused", REJECTED_MESSAGE_SCHEMA)
    backfill(data.source, lake, data.quarantine, HISTORY)
    october_file, _ = list_data_files(lake.children)

    messages.deliver(
        make_insert_message(1, "p", "p", log="edited"),
        make_insert_message(2, "new", "p"),
        make_insert_message(3, "orphan", "unknown"),
    )
    tables = {
        "versions": data.new_table("versions", capture.versions_schema(CHILD)),
        "parents": lake.parents,
    }
    capture.archive_messages(
        CHILD, messages.stream, lake.children, quarantine, **tables
    ).drain(data.checkpoint)
    assert october_file in list_data_files(lake.children)
    assert values(lake.children, "id", "log", "archive_day") == [
        ("new", None, date(2023, 11, 9)),
        ("orphan", None, None),
        ("p", "edited", date(2023, 11, 9)),
        ("q", None, date(2023, 10, 1)),
    ]


def test_raw_parent_messages_are_upserted_into_unversioned_table(
    make_dataset, messages
):
    data = make_dataset(lake_workflows=[archived(parent("a", log="copied"))] * 2)
    lake = data.lake.parents
    quarantine = data.new_table("refused", REJECTED_MESSAGE_SCHEMA)
    versions = data.new_table("versions", capture.versions_schema(PARENT))
    job = capture.archive_messages(
        PARENT, messages.stream, lake, quarantine, versions=versions
    )

    messages.deliver(
        make_insert_message(10, "", "", workflow_id="a", log="new", upload_ttl=2.5)
    )
    with stopped_at(versions, "append"):
        job.drain(data.checkpoint)
    messages.deliver(
        make_insert_message(5, "", "", workflow_id="a"),
        make_insert_message(11, "", "", workflow_id="a", upload_ttl="Infinity"),
    )
    job.drain(data.checkpoint)
    assert values(lake, "log", "upload_ttl") == [("new", 3)]
    assert data.spark.read.parquet(lake.path).columns == PARENT.lake_columns
    assert values(quarantine, "message_id", "reason") == [
        (11, "upload_ttl_out_of_range")
    ]


def test_integer_timestamps_are_accepted_unless_utc_conversion_overflows(
    spark, make_dataset
):
    year_10000 = 253_402_300_800_000_000
    utc_offset_micros = 8 * 3600 * 10**6
    timestamps = {"far": year_10000, "last": 2**63 - 1, "too_early": -(2**63)}
    raw_messages = [
        make_insert_message(seq, key, "p", create_time=ts, update_time=ts)
        for seq, (key, ts) in enumerate(timestamps.items())
    ]
    data = make_dataset(result_messages=raw_messages)
    parsed_df = queries.changelog_source(spark, data.folder).select("id", "create_time")
    assert to_multiset(parsed_df) == dict.fromkeys(timestamps.items(), 1)
    archived_df = queries.cdc_archive_children(spark, data.folder).select(
        "id", "update_time"
    )
    assert to_multiset(archived_df) == {
        ("far", year_10000 - utc_offset_micros): 1,
        ("last", 2**63 - 1 - utc_offset_micros): 1,
    }
    validated_df = capture.archivable_messages(
        CHILD, data.read("result_messages"), "Asia/Shanghai"
    )
    assert values(validated_df, "reason") == [None, None, "create_time_out_of_range"]


def test_mid_batch_failure_loses_no_rows(make_dataset, changes):
    data = make_dataset(
        lake_workflows=[archived(parent("a", log="copied"))] * 2
        + [archived(parent("b"))]
    )
    lake = data.clone("lake_workflows", capture.archive_schema(PARENT))
    quarantine = data.new_table("refused", capture.rejected_image_schema(PARENT))
    job = capture.archive_changes(PARENT, changes.stream, lake, quarantine)
    updated_row = parent("a", log="edited")
    changes.deliver(
        change(1, "u", after=updated_row),
        change(2, "u", after=parent("a", None)),
        change(3, "d", updated_row),
    )

    with stopped_at(lake, "_publish"):
        job.drain(data.checkpoint)
    assert values(lake, "workflow_id", "log") == [
        ("a", "copied"),
        ("a", "copied"),
        ("b", None),
    ]
    job.drain(data.checkpoint)
    assert values(lake, "workflow_id", "log", "seq") == [
        ("a", "edited", 1),
        ("b", None, None),
    ]
    assert values(quarantine, "seq", "workflow_id", "reason") == [
        (2, "a", "null_create_time")
    ]


def test_late_change_does_not_reinsert_deleted_key(make_dataset, changes):
    data = make_dataset()
    mirror = data.new_table("mirror", capture.mirror_schema(PARENT))
    job = capture.mirror_changes(PARENT, changes.stream, mirror)
    changes.deliver(change(5, "d", before=parent("a")))
    changes.deliver(change(4, "c", after=parent("a")))
    job.drain(data.checkpoint)
    assert capture.get_live_rows(mirror).isEmpty()

    changes.deliver(change(6, "c", after=parent("a")))
    job.drain(data.checkpoint)
    assert values(capture.get_live_rows(mirror), "seq") == [6]


def test_stream_resumes_from_checkpoint_without_reprocessing_input(
    make_dataset, changes
):
    data = make_dataset()
    change_log = data.new_table("log", PARENT.change_schema)
    job = ingest.ingest_changes(changes.stream, change_log)
    first_change = change(1, "c", after=parent("a"))
    second_change = change(2, "x")
    changes.deliver(first_change, first_change)
    query = job.start(data.checkpoint)
    query.processAllAvailable()
    query.stop()

    batches = []
    changes.deliver(first_change, second_change)
    replace(
        job,
        apply=lambda batch_df: (
            batches.append(values(batch_df, "seq")),
            job.apply(batch_df),
        ),
    ).drain(data.checkpoint)
    assert batches == [[1, 2]]
    assert values(
        change_log.read().select("seq", "after.workflow_id"), "seq", "workflow_id"
    ) == [(1, "a"), (2, None)]


def test_invalid_messages_are_quarantined_with_their_payload(make_dataset, messages):
    data = make_dataset()
    lake = data.new_table("lake", capture.message_archive_schema(CHILD))
    quarantine = data.new_table("refused", REJECTED_MESSAGE_SCHEMA)
    null_time_message = make_insert_message(2, "b", "p", create_time=None)
    messages.deliver(
        make_insert_message(1, "a", "p"),
        null_time_message,
        make_insert_message(3, "c", "p") | {"payload": "{"},
    )
    capture.archive_messages(CHILD, messages.stream, lake, quarantine).drain(
        data.checkpoint
    )
    assert values(lake, "id") == ["a"]
    payloads_by_reason = dict(values(quarantine, "reason", "payload"))
    assert payloads_by_reason == {
        "not_a_json_object": "{",
        "null_create_time": null_time_message["payload"],
    }


def test_late_change_merges_two_sessions(make_dataset, changes):
    data = make_dataset()
    activity = data.new_table("activity", monitors.ACTIVITY_SCHEMA)
    job = monitors.track_activity(
        changes.stream, data.new_table("seen", monitors.EDIT_EVENT_SCHEMA), activity
    )
    event_times = ["2023-12-01 10:10", "2023-12-01 10:40", "2023-12-01 11:10"]
    updates = [
        change(seq, "u", after=parent("a"), time=event_time)
        for seq, event_time in enumerate(event_times)
    ]

    changes.deliver(updates[0], updates[2])
    job.drain(data.checkpoint)
    assert values(monitors.sessionize(activity.read()), "changes") == [1, 1]
    changes.deliver(updates[1])
    job.drain(data.checkpoint)
    assert values(monitors.sessionize(activity.read()), "changes", "last_seq") == [
        (3, 2)
    ]


def test_live_backfill_leaves_no_missing_rows_or_partial_families(
    make_dataset, changes, messages
):
    """The parent "new" and its child are inserted between the parent snapshot and the child snapshot."""
    pre_snapshot_change = change(1, "c", after=parent("old", log="first"))
    data = make_dataset(
        src_workflow=[parent("old", log="copied")],
        src_result=[child("o1", "old"), child("n1", "new")],
        workflow_changes=[pre_snapshot_change],
    )
    job = families.LiveBackfill.create(data.new_table)
    with pytest.raises(RuntimeError, match="copied before"):
        job.follow(changes.stream, messages.stream)

    with stopped_at(job.lake.children, "replace"):
        job.copy(
            data.source, data.read("workflow_changes"), data.read("result_messages")
        )
    later_changes_df = data.read("workflow_changes").selectExpr("seq + 100 AS seq")
    job.copy(data.source, later_changes_df, data.read("result_messages"))
    assert keys(job.lake) == (["old"], ["o1"])
    assert values(job.rows(CHILD), "id", "is_waiting") == [("n1", True), ("o1", False)]

    cdc_job = job.follow(changes.stream, messages.stream)
    changes.deliver(pre_snapshot_change)
    messages.deliver(
        make_insert_message(1, "n2", "new"), make_insert_message(2, "o2", "old")
    )
    cdc_job.drain(data.checkpoint)
    assert keys(job.lake) == (["old"], ["o1", "o2"]) and values(
        job.lake.parents, "log"
    ) == ["copied"]

    changes.deliver(change(2, "c", after=parent("new")))
    cdc_job.drain(data.checkpoint)
    assert (
        keys(job.lake) == (["new", "old"], ["n1", "n2", "o1", "o2"])
        and job.waiting.read().isEmpty()
    )


def test_live_backfill_never_exposes_parent_without_its_children(
    make_dataset, changes, messages, monkeypatch
):
    """Inject a failure after every write, with the family "new" inserted between the job's two source reads."""
    data = make_dataset(src_workflow=[parent("old")], src_result=[child("o1", "old")])
    job = families.LiveBackfill.create(data.new_table)
    original_publish = ParquetTable._publish
    later_children_df = make_dataset(
        src_result=[child("o1", "old"), child("n1", "new")]
    ).read("src_result")
    monkeypatch.setattr(data.source.children, "read", lambda: later_children_df)
    changes.deliver(change(1, "c", after=parent("new")))
    messages.deliver(make_insert_message(1, "n2", "new"))

    def publish_then_fail(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise OSError("stopped")

    monkeypatch.setattr(ParquetTable, "_publish", publish_then_fail)
    lake_states = []
    for step in (
        lambda: job.copy(
            data.source, data.read("workflow_changes"), data.read("result_messages")
        ),
        lambda: job.follow(changes.stream, messages.stream).drain(data.checkpoint),
    ):
        for _ in range(8):
            try:
                step()
                break
            except Exception as error:
                assert "stopped" in str(error)
                lake_states.append(keys(job.lake))
    children_by_parent = {"old": {"o1"}, "new": {"n1", "n2"}}
    assert all(
        children_by_parent[key] <= set(children)
        for parents, children in lake_states
        for key in parents
    )
    assert len(lake_states) == 7 and lake_states[-1] == (
        ["new", "old"],
        ["n1", "n2", "o1"],
    )
