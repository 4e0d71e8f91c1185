"""Test that lake maintenance rewrites are atomic and idempotent."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from lakeward.archive.loading import conform_to_table
from lakeward.entities import CHILD, PARENT
from lakeward.functions.times import DEFAULT_ZONE, HOUR, now
from lakeward.maintenance.layout import (
    partition_by_archive_day,
    refile_children,
    refresh_parent_days,
)
from lakeward.maintenance.mending import (
    WATERMARK_SCHEMA,
    deduplicate,
    upsert_updated_parents,
    repair,
)
from lakeward.sources import parquet
from lakeward.sources.dataset import HISTORY, Dataset
from lakeward.streaming.capture import message_archive_schema
from lakeward.streaming.job import upsert
from tests.comparison import to_multiset
from tests.helpers import (
    NO_BROADCAST,
    archived,
    at,
    child,
    list_data_files,
    parent,
    settings,
    stopped_at,
    values,
)

WATERMARK = at("2023-11-10")


def test_deduplicate_is_atomic_and_idempotent(make_dataset):
    lake_rows = [
        archived(row)
        for row in (
            child("a", "p", log="z"),
            child("a", "p", update_time=WATERMARK),
            child("b", "p"),
        )
    ]
    lake = make_dataset(lake_results=lake_rows).lake.children
    with stopped_at(lake, "_publish"):
        deduplicate(CHILD, lake)
    assert values(lake, "id") == ["a", "a", "b"]

    assert values(deduplicate(CHILD, lake), "id", "copies") == [("a", 2)]
    assert values(lake, "id", "log") == [("a", None), ("b", None)]
    files = list_data_files(lake)
    assert deduplicate(CHILD, lake).isEmpty() and list_data_files(lake) == files


def test_repair_preserves_purged_rows_and_is_idempotent(make_dataset):
    dataset = make_dataset(
        src_workflow=[parent("p")],
        src_result=[child("lost", "p"), child("wrong", "p", log="right")],
        lake_results=[archived(child("purged", "q"))] * 2
        + [archived(child("wrong", "p"))],
    )
    lake = dataset.lake.children
    with stopped_at(lake, "_publish"):
        repair(CHILD, dataset.source, lake, HISTORY)
    assert to_multiset(lake.read()) == to_multiset(dataset.read("lake_results"))

    repair(CHILD, dataset.source, lake, HISTORY)
    assert values(lake, "id", "log") == [
        ("lost", None),
        ("purged", None),
        ("purged", None),
        ("wrong", "right"),
    ]
    files = list_data_files(lake)
    assert (
        values(repair(CHILD, dataset.source, lake, HISTORY), "action")
        == ["verified"] * 2
        and list_data_files(lake) == files
    )


def test_watermark_is_saved_only_after_upsert_succeeds(make_dataset):
    dataset = make_dataset(
        src_workflow=[
            parent("edited", update_time=WATERMARK, log="new"),
            parent("unfit", None, update_time=WATERMARK),
            parent("old"),
        ],
        lake_workflows=[archived(parent("edited"))] * 2,
    )
    lake = dataset.lake.parents
    watermarks = dataset.new_table("marks", WATERMARK_SCHEMA)
    tables = (dataset.source.parents, lake, dataset.quarantine.parents, watermarks)
    with pytest.raises(ValueError, match="no mark"):
        upsert_updated_parents(*tables)
    with stopped_at(lake, "replace"):
        upsert_updated_parents(*tables, since=WATERMARK)
    assert watermarks.read().isEmpty()

    assert values(upsert_updated_parents(*tables, since=WATERMARK), "action") == [
        "rejected",
        "updated",
    ]
    assert values(upsert_updated_parents(*tables, since=WATERMARK), "action") == [
        "rejected",
        "skipped",
    ]
    assert values(upsert_updated_parents(*tables), "action") == ["rejected", "skipped"]
    assert values(lake, "workflow_id", "log") == [("edited", "new")]
    assert values(dataset.quarantine.parents, "workflow_id", "reason") == [
        ("unfit", "null_create_time")
    ]


def test_upsert_misses_no_updates_under_replication_lag(make_dataset):
    age_hours = {"seen": 3, "still_replicating": 2, "misdated": -500}
    updates = [
        parent(key, update_time=now(DEFAULT_ZONE) - age * HOUR)
        for key, age in age_hours.items()
    ]
    lagging = make_dataset(src_workflow=updates[::2])
    caught_up = make_dataset(src_workflow=updates)
    tables = (
        lagging.lake.parents,
        lagging.quarantine.parents,
        lagging.new_table("marks", WATERMARK_SCHEMA),
    )
    upsert_updated_parents(lagging.source.parents, *tables, since=WATERMARK)
    assert values(tables[-1], "mark") == [updates[0]["update_time"] - HOUR]
    upsert_updated_parents(caught_up.source.parents, *tables)
    assert values(lagging.lake.parents, "workflow_id") == sorted(age_hours)


@pytest.mark.parametrize("job", ["refresh", "repair", "merge"])
def test_stale_cdc_event_is_ignored_after_maintenance(make_dataset, job):
    dataset = make_dataset(
        src_workflow=[parent("a", update_time=WATERMARK, log="source")]
    )
    lake = dataset.daily_table("lake", message_archive_schema(PARENT))
    watermarks = dataset.new_table("marks", WATERMARK_SCHEMA)

    def apply_change(seq: int) -> None:
        overrides = {
            "seq": lit(seq).cast("long"),
            "log": lit(f"change {seq}"),
            "update_time": col("create_time"),
        }
        upsert(
            lake,
            conform_to_table(
                PARENT,
                dataset.read("src_workflow").withColumns(overrides),
                lake,
                DEFAULT_ZONE,
            ),
            PARENT.key,
        )

    jobs = {
        "refresh": lambda: refresh_parent_days(dataset.source.parents, lake),
        "repair": lambda: repair(PARENT, dataset.source, lake, HISTORY),
        "merge": lambda: upsert_updated_parents(
            dataset.source.parents,
            lake,
            dataset.quarantine.parents,
            watermarks,
            WATERMARK,
        ),
    }
    apply_change(10)
    jobs[job]()
    apply_change(5)
    assert values(lake, "log", "seq") == [("source", 10)]


def test_refresh_skips_partitions_that_would_lose_keys(make_dataset):
    refreshed_row = parent("safe", "2023-11-01")
    skipped_row = parent("risky", "2023-11-02")
    dataset = make_dataset(
        src_workflow=[refreshed_row | {"log": "new"}, skipped_row | {"log": "new"}],
        lake_workflows=[
            archived(row)
            for row in (
                refreshed_row,
                refreshed_row,
                skipped_row,
                parent("purged", "2023-11-02"),
            )
        ],
    )
    lake = dataset.empty_lake.parents
    partition_by_archive_day(PARENT, dataset.lake, lake)
    (skipped_file,) = (file for file in list_data_files(lake) if "2023-11-02" in file)
    refresh_parent_days(dataset.source.parents, lake)
    assert values(lake, "workflow_id", "log") == [
        ("purged", None),
        ("risky", None),
        ("safe", "new"),
    ]
    assert skipped_file in list_data_files(lake)


def test_refresh_rejects_lake_with_unpartitioned_rows(make_dataset):
    dataset = make_dataset(
        src_workflow=[parent("a")], lake_workflows=[archived(parent("a"))]
    )
    lake = dataset.clone("lake_workflows", dataset.empty_lake.parents.schema)
    with pytest.raises(ValueError, match="file it by day first"):
        refresh_parent_days(dataset.source.parents, lake)
    assert values(lake, "workflow_id") == ["a"]


def test_partitioning_preserves_rows_and_bounds_file_count_and_size(
    spark, awkward_folder, no_broadcast, monkeypatch
):
    monkeypatch.setattr(parquet, "ROWS_PER_FILE", 1000)
    dataset = Dataset(spark, awkward_folder)
    target_table = dataset.empty_lake.children
    partition_by_archive_day(CHILD, dataset.lake, target_table)
    assert to_multiset(target_table.read().drop("archive_day")) == to_multiset(
        dataset.read("lake_results")
    )
    partition_sizes = values(
        target_table.read().groupBy("archive_day").count(), "count"
    )
    assert len(list_data_files(target_table)) == sum(
        -(-row_count // 1000) for row_count in partition_sizes
    )
    with pytest.raises(ValueError, match="already"):
        partition_by_archive_day(CHILD, dataset.lake, target_table)


@pytest.mark.parametrize("changed", [{}, NO_BROADCAST], ids=["small", "large"])
def test_refile_children_moves_rows_to_parent_partition(spark, make_dataset, changed):
    key_pairs = [
        ("m1", "moved"),
        ("m1", "moved"),
        ("l1", "late"),
        ("s1", "still"),
        ("o1", "gone"),
        ("o2", None),
    ]
    dataset = make_dataset(
        src_workflow=[
            parent("moved", "2023-11-10 00:30"),
            parent("late", "2023-11-10 23:30"),
        ],
        lake_workflows=[
            archived(parent("moved", "2023-11-09")),
            archived(parent("still", "2023-11-01")),
        ],
        lake_results=[
            archived(child(key, parent_key, log=key)) for key, parent_key in key_pairs
        ],
    )
    lake = dataset.empty_lake
    old_day = date(2023, 11, 9)
    new_day = date(2023, 11, 10)
    for entity in (PARENT, CHILD):
        partition_by_archive_day(entity, dataset.lake, lake[entity])
    updates_df = dataset.source.rows_in(PARENT, HISTORY)
    lake.parents.replace(
        conform_to_table(PARENT, updates_df, lake.parents, DEFAULT_ZONE), [PARENT.key]
    )
    rows_before = to_multiset(lake.children.read())
    payloads_before = to_multiset(lake.children.read().drop("archive_day"))
    (unaffected_file,) = (
        name for name in list_data_files(lake.children) if "2023-11-01" in name
    )

    with settings(spark, changed):
        with stopped_at(lake.children, "_publish"):
            refile_children(lake)
        assert to_multiset(lake.children.read()) == rows_before
        report_df = refile_children(lake)

    assert values(report_df, *report_df.columns) == [
        (None, new_day, 1, 1),
        (old_day, new_day, 1, 2),
    ]
    moved_keys = ["l1", "m1", "m1"]
    unchanged_rows = [("o1", None), ("o2", None), ("s1", date(2023, 11, 1))]
    assert (
        values(lake.children, "id", "archive_day")
        == [(key, new_day) for key in moved_keys] + unchanged_rows
    )
    assert to_multiset(lake.children.read().drop("archive_day")) == payloads_before
    files = list_data_files(lake.children)
    assert unaffected_file in files
    assert refile_children(lake).isEmpty() and list_data_files(lake.children) == files


def test_refile_children_rejects_unpartitioned_lake(make_dataset):
    with pytest.raises(ValueError, match="filed by day"):
        refile_children(make_dataset().lake)
