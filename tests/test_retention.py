"""Tests that purges and restores lose no rows when interrupted at any stage."""

from __future__ import annotations

from datetime import date

import pytest
from lakeward.entities import JOURNAL_SCHEMA
from lakeward.functions.times import DAY
from lakeward.operators.joins import union_all
from lakeward.retention.guarded import (
    archive_and_purge,
    purge_overdue_families,
    sweep_orphans,
)
from lakeward.retention.lifecycle import run_lifecycle
from lakeward.retention.restore import restore
from lakeward.sources.dataset import AS_OF
from tests.comparison import to_multiset
from tests.helpers import archived, at, between, child, keys, parent, stopped_at, values

EXPIRED_TIME = "2023-09-10 12:00"
EXPIRED_DAY = between("2023-09-10", "2023-09-11")
PARENTS = [
    parent("a", EXPIRED_TIME),
    parent("b", EXPIRED_TIME),
    parent("young", "2023-09-11", log="x"),
    parent("undated", None),
]
CHILDREN = [
    child("a1", "a"),
    child("a2", "a"),
    child("b1", "b"),
    child("y1", "young", EXPIRED_TIME),
    child("orphan", "a ", EXPIRED_TIME),
]
ALL_KEYS = (["a", "b", "undated", "young"], ["a1", "a2", "b1", "orphan", "y1"])
RETAINED_KEYS = (["undated", "young"], ["orphan", "y1"])


@pytest.fixture
def data(make_dataset):
    return make_dataset(src_workflow=PARENTS, src_result=CHILDREN)


def create_journal_table(data):
    return data.new_table("journal", JOURNAL_SCHEMA)


def test_mismatched_archive_copy_blocks_purge_of_entire_family(make_dataset):
    archived_children = [archived(CHILDREN[0]), archived(CHILDREN[0], log="")]
    data = make_dataset(
        src_workflow=PARENTS, src_result=CHILDREN, lake_results=archived_children
    )
    families_df = archive_and_purge(
        data.source, data.lake, data.quarantine, EXPIRED_DAY
    )
    assert values(families_df, *families_df.columns) == [
        ("a", 2, 2, 1, False),
        ("b", 1, 2, 0, True),
    ]
    assert keys(data.source) == (
        ["a", "undated", "young"],
        ["a1", "a2", "orphan", "y1"],
    )
    assert keys(data.lake) == (["a", "b"], ["a1", "a1", "a2", "b1"])


def test_nothing_is_purged_if_append_silently_drops_rows(data, monkeypatch):
    monkeypatch.setattr(data.lake.children, "append", lambda df: df.count())
    archive_and_purge(data.source, data.lake, data.quarantine, EXPIRED_DAY)
    sweep_orphans(data.source, data.lake.children, AS_OF)
    assert keys(data.source) == ALL_KEYS


def test_verified_purge_recovers_from_failure_at_every_stage(data):
    append_stages = [(data.lake.children, "append"), (data.lake.parents, "append")]
    for stage in [
        *append_stages,
        (data.source.children, "delete"),
        (data.source.parents, "delete"),
    ]:
        with stopped_at(*stage):
            archive_and_purge(data.source, data.lake, data.quarantine, EXPIRED_DAY)
        assert (
            tuple(
                sorted({*source_keys, *lake_keys})
                for source_keys, lake_keys in zip(keys(data.source), keys(data.lake))
            )
            == ALL_KEYS
        )
    archive_and_purge(data.source, data.lake, data.quarantine, EXPIRED_DAY)
    assert keys(data.source) == RETAINED_KEYS
    assert keys(data.lake) == (["a", "b"], ["a1", "a2", "b1"])


def test_overdue_purge_completes_partial_deletes_and_records_skipped_families(
    make_dataset,
):
    partially_purged_parent = parent("half", "2021-01-01")
    data = make_dataset(
        src_workflow=[*PARENTS, partially_purged_parent],
        src_result=CHILDREN,
        lake_workflows=[
            archived(row) for row in [*PARENTS[:2], partially_purged_parent]
        ],
        lake_results=[archived(row) for row in CHILDREN[1:3]],
    )
    skipped_journal = create_journal_table(data)
    first_report, second_report = (
        purge_overdue_families(data.source, data.lake, AS_OF, skipped_journal)
        for _ in range(2)
    )
    assert values(first_report, *first_report.columns) == [
        (date(2021, 1, 1), 1, 0, 0, 0),
        (date(2023, 9, 10), 1, 1, 1, 2),
    ]
    assert values(second_report, *second_report.columns) == [
        (date(2023, 9, 10), 0, 0, 1, 2)
    ]
    assert values(skipped_journal, "workflow_id") == ["a"]
    assert keys(data.source) == (
        ["a", "undated", "young"],
        ["a1", "a2", "orphan", "y1"],
    )


def test_orphan_is_archived_once_before_it_is_deleted(data):
    for stage in [(data.lake.children, "append"), (data.source.children, "delete")]:
        with stopped_at(*stage):
            sweep_orphans(data.source, data.lake.children, AS_OF)
        assert keys(data.source) == ALL_KEYS
    sweep_orphans(data.source, data.lake.children, AS_OF)
    assert values(data.lake.children, "id") == ["orphan"]
    assert values(data.source.children, "id") == ["a1", "a2", "b1", "y1"]


def test_batched_daily_runs_match_sequential_runs(make_dataset):
    """Use a retention period short enough that later runs purge rows archived by earlier runs."""
    days_by_key = {f"d{age}": str(AS_OF - age * DAY) for age in range(7)}
    tables = {
        "src_workflow": [parent(key, day) for key, day in days_by_key.items()],
        "src_result": [
            child(f"{key}-{create_time}", key, create_time)
            for key in days_by_key
            for create_time in (EXPIRED_TIME, None)
        ],
    }
    sequential = make_dataset(**tables)
    batched = make_dataset(**tables)

    def run(data, as_of, runs=1):
        return run_lifecycle(
            data.source,
            data.lake,
            data.quarantine,
            create_journal_table(data),
            as_of,
            runs,
            1,
            2,
        )

    reports_df = union_all(
        run(sequential, AS_OF - days_ago * DAY) for days_ago in (2, 1, 0)
    )
    assert to_multiset(reports_df) == to_multiset(run(batched, AS_OF, runs=3))
    assert (keys(sequential.source), keys(sequential.lake)) == (
        keys(batched.source),
        keys(batched.lake),
    )
    assert values(run(batched, AS_OF), "appended_rows", "purged_rows") == [
        (0, 0),
        (0, 0),
    ]


def test_retention_shorter_than_archive_age_is_rejected(data):
    with pytest.raises(ValueError, match="retention"):
        run_lifecycle(
            data.source,
            data.lake,
            data.quarantine,
            create_journal_table(data),
            AS_OF,
            retention_days=10,
        )


def test_restore_resumes_after_failure_between_parent_and_child_inserts(make_dataset):
    reparented_versions = [
        archived(child("moved", "gone")),
        archived(child("moved", "live", update_time=at(EXPIRED_TIME))),
    ]
    data = make_dataset(
        src_workflow=[parent("live")],
        lake_workflows=[archived(parent("gone"), _tag="t", upload_ttl=3)] * 2
        + [archived(parent("live"))],
        lake_results=[
            archived(child("g1", "gone")),
            archived(child("deleted_on_purpose", "live")),
            *reparented_versions,
        ],
        requested_keys=[
            {"request_id": request_id, "workflow_id": key}
            for request_id, key in enumerate(["gone", "gone", "live", None])
        ],
    )
    restore_args = (
        data.read("requested_keys"),
        data.source,
        data.lake,
        create_journal_table(data),
    )
    with stopped_at(data.source.children, "append"):
        restore(*restore_args)
    assert keys(data.source) == (["gone", "live"], [])

    assert [restore(*restore_args) for _ in range(2)] == [
        {"parent": 0, "child": 1},
        {"parent": 0, "child": 0},
    ]
    assert values(data.source.children, "id") == ["g1"]
    assert values(data.source.parents, "workflow_id", "tag", "upload_ttl") == [
        ("gone", "t", 3.0),
        ("live", None, None),
    ]

    data.source.children.delete(data.read("lake_results").select("id"))
    assert restore(*restore_args) == {"parent": 0, "child": 0}
