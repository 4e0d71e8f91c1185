"""Tests for the archive jobs: idempotency, failure recovery and invalid-row handling."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from lakeward.archive.backfill import (
    REPORT_SCHEMA,
    backfill,
    backfill_strict,
    resume_backfill,
)
from lakeward.archive.loading import InvalidRowsError, validate
from lakeward.archive.paged import PAGE_LOG_SCHEMA, PagedBackfill
from lakeward.archive.release import release_logged, release_quarantined
from lakeward.archive.rolling import archive, sweep_late_children
from lakeward.archive.snapshot import (
    copy_snapshot,
    load_snapshot_into_lake,
    snapshot_schema,
)
from lakeward.entities import CHILD, PARENT, TEXT, schema_of
from lakeward.functions.times import DEFAULT_ZONE
from lakeward.maintenance.layout import partition_by_archive_day
from lakeward.operators.mapping import to_lake
from lakeward.plans.gaps import find_gaps
from lakeward.sources.dataset import AS_OF, Dataset
from tests.comparison import to_multiset
from tests.helpers import (
    archived,
    at,
    between,
    child,
    list_data_files,
    keys,
    parent,
    count_broadcast_rows,
    settings,
    stopped_at,
    values,
)

NOVEMBER = between("2023-11-01", "2023-12-01")
PARENTS = [
    parent("morning", "2023-11-09 08:00", upload_ttl=2.5, tag="t"),
    parent("night", "2023-11-09 23:59:59"),
    parent("overflowing", upload_ttl=3e9),
    parent("undated", None, upload_ttl=float("nan")),
    parent("young", "2023-12-09"),
]
CHILDREN = [
    child("early", "morning"),
    child("past_midnight", "night", "2023-11-10 00:00:01"),
    child("undated", "morning", None),
    child("orphan", "Morning"),
    child("keyless", None),
]
ARCHIVABLE_KEYS = (["morning", "night"], ["early", "past_midnight"])


@pytest.fixture
def data(make_dataset):
    return make_dataset(src_workflow=PARENTS, src_result=CHILDREN)


def test_backfill_is_idempotent_across_overlapping_windows(data):
    lake = data.empty_lake
    windows = [
        between("2023-11-01", "2023-11-09 12:00"),
        between("2023-11-09 12:00", "2023-12-01"),
        NOVEMBER,
    ]
    copied_counts = [
        backfill(data.source, lake, data.quarantine, window) for window in windows
    ]
    assert copied_counts == [
        {"child": 1, "parent": 1},
        {"child": 1, "parent": 1},
        {"child": 0, "parent": 0},
    ]
    assert values(lake.parents, "workflow_id", "_tag", "upload_ttl") == [
        ("morning", "t", 3),
        ("night", None, None),
    ]
    assert values(lake.children, "archive_day") == [date(2023, 11, 9)] * 2
    assert values(data.quarantine.parents, "upload_ttl", "reason") == [
        (3e9, "upload_ttl_out_of_range")
    ]
    assert values(data.quarantine.children, "id", "reason") == [
        ("undated", "null_create_time")
    ]


def test_backfill_interprets_naive_timestamps_in_given_time_zone(data):
    backfill(
        data.source,
        data.empty_lake,
        data.quarantine,
        NOVEMBER,
        zone="Europe/Berlin",
        entities=[PARENT],
    )
    min_epoch_seconds = (
        data.empty_lake.parents.read()
        .selectExpr("min(unix_seconds(create_time))")
        .first()[0]
    )
    assert min_epoch_seconds == at("2023-11-09 07:00+00:00").timestamp()


def test_archive_skips_keys_already_in_another_partition(spark, given_tables):
    data = Dataset(spark, given_tables / "sf0.01")
    for entity in (PARENT, CHILD):
        partition_by_archive_day(entity, data.lake, data.empty_lake[entity])
    day_bounds = at("2023-09-10"), at("2023-09-11")
    unpartitioned_run, partitioned_run = (
        archive(data.source, lake, data.quarantine, *day_bounds)
        for lake in (data.lake, data.empty_lake)
    )
    assert to_multiset(partitioned_run.daily_summary()) == to_multiset(
        unpartitioned_run.daily_summary()
    )
    assert (partitioned_run.appended(PARENT), partitioned_run.appended(CHILD)) == (
        4,
        14,
    )


def test_archive_recovers_from_failure_between_child_and_parent_writes(data):
    with stopped_at(data.lake.parents, "append"):
        archive(data.source, data.lake, data.quarantine, as_of=AS_OF)
    assert keys(data.lake) == ([], ARCHIVABLE_KEYS[1])

    run = archive(data.source, data.lake, data.quarantine, as_of=AS_OF)
    assert (run.appended(PARENT), run.appended(CHILD)) == (2, 0)
    assert keys(data.lake) == ARCHIVABLE_KEYS
    assert keys(data.quarantine) == (["overflowing"], ["undated"])


def test_rerun_after_partial_purge_leaves_lake_files_unchanged(data):
    archive(data.source, data.lake, data.quarantine, NOVEMBER.start, NOVEMBER.end)
    files_before = list_data_files(data.lake.parents), list_data_files(
        data.lake.children
    )
    data.source.parents.delete(
        data.read("src_workflow").filter("tag = 't'").select("workflow_id")
    )
    archive(data.source, data.lake, data.quarantine, NOVEMBER.start, NOVEMBER.end)
    assert (
        list_data_files(data.lake.parents),
        list_data_files(data.lake.children),
    ) == files_before


@pytest.mark.parametrize("bound", ["start", "end"])
def test_archive_rejects_window_with_only_one_bound(data, bound):
    with pytest.raises(ValueError, match="both"):
        archive(data.source, data.lake, data.quarantine, **{bound: NOVEMBER.start})


def test_strict_backfill_writes_no_rows_for_failed_slice_until_rerun(data):
    lake = data.empty_lake.children
    reports = data.new_table("reports", REPORT_SCHEMA)
    copy_log = data.clone("copy_log")
    report = backfill_strict(data.source, lake, reports, NOVEMBER, copy_log=copy_log)
    gaps = find_gaps(copy_log.read(), NOVEMBER).filter("entity = 'child'")
    assert values(gaps, "gap_start", "gap_end") == [
        (at("2023-11-09 08:00"), at("2023-11-09 09:00"))
    ]
    assert values(report.failed, "slice_start", "expected_rows", "written_rows") == [
        (at("2023-11-09 08:00"), 2, 0)
    ]
    assert values(lake, "id") == ["past_midnight"]

    data.source.children.delete(
        data.read("src_result").filter("create_time IS NULL").select("id")
    )
    assert backfill_strict(data.source, lake, reports, NOVEMBER).failed.isEmpty()
    assert values(lake, "id") == ARCHIVABLE_KEYS[1]
    assert values(reports.read().groupBy("status").count(), "status", "count") == [
        ("copied", 2),
        ("empty", 718),
    ]


def test_resume_skips_completed_slices_and_already_archived_rows(make_dataset):
    base_entry = {
        "slice_start": at("2023-11-09 08:00"),
        "slice_end": at("2023-11-09 09:00"),
        "logged_at": at("2023-12-01"),
    }
    log_entries = [
        base_entry | {"log_id": 1, "entity": "parent", "outcome": "done"},
        base_entry | {"log_id": 2, "entity": "child"},
    ]
    data = make_dataset(
        src_workflow=PARENTS,
        src_result=CHILDREN,
        lake_results=[archived(CHILDREN[0])],
        copy_log=log_entries,
    )
    copy_log = data.clone("copy_log")

    with stopped_at(data.lake.parents, "append"):
        resume_backfill(data.source, data.lake, data.quarantine, copy_log, NOVEMBER)
    assert values(copy_log, "log_id") == [1, 2]

    resume_backfill(data.source, data.lake, data.quarantine, copy_log, NOVEMBER)
    assert keys(data.lake) == (["night"], ARCHIVABLE_KEYS[1])
    assert find_gaps(copy_log.read(), NOVEMBER).isEmpty()
    assert (
        resume_backfill(data.source, data.lake, data.quarantine, copy_log, NOVEMBER)
        .daily_summary()
        .isEmpty()
    )
    assert len(set(values(copy_log, "log_id"))) == copy_log.read().count() == 5


def test_paged_backfill_resumes_from_interrupted_page(make_dataset):
    burst_rows = [child(f"c{i}", "morning") for i in range(1, 5)]
    data = make_dataset(
        src_workflow=PARENTS, src_result=[*burst_rows, child("c5", "morning", None)]
    )
    window = between("2023-11-09 08:00", "2023-11-09 09:00")
    lake = data.empty_lake
    page_log = data.new_table("pages", PAGE_LOG_SCHEMA)
    copy_log = data.clone("copy_log")
    job = PagedBackfill(
        CHILD,
        data.source,
        lake,
        data.quarantine,
        page_log,
        copy_log,
        window,
        page_size=2,
    )

    assert job.run(stop_at=col("page_offset") > 0) == 13
    assert values(lake.children, "id") == ["c1", "c2"] and copy_log.read().isEmpty()
    # Delete a row from the first page; it would reappear if that page were reprocessed.
    lake.children.delete(lake.children.read().filter("id = 'c1'").select("id"))
    with stopped_at(page_log, "append"):
        job.run(pages_per_write=1)
    assert values(lake.children, "id") == ["c2", "c3", "c4"] and values(
        page_log, "page_offset"
    ) == [0]

    assert job.run() == 0
    assert values(lake.children, "id") == ["c2", "c3", "c4"] and values(
        data.quarantine.children, "id"
    ) == ["c5"]
    non_empty_pages = page_log.read().filter("lake_rows + rejected_rows > 0")
    assert values(non_empty_pages, "page_offset", "rejected_rows", "lake_rows") == [
        (0, 0, 2),
        (2, 0, 2),
        (4, 1, 0),
    ]
    assert find_gaps(copy_log.read(), window).filter("entity = 'child'").isEmpty()

    data.source.children.append(
        data.read("src_result").filter("id = 'c1'").withColumn("id", lit("c2b"))
    )
    job.run()
    assert "c2b" in values(lake.children, "id")


@pytest.mark.parametrize("threshold", ["10m", "40k"])
def test_paged_backfill_does_not_broadcast_row_keys(
    spark, make_dataset, tmp_path, threshold
):
    burst_rows = [child(f"c{i:04}", "morning") for i in range(4000)]
    null_time_rows = [child(f"b{i}", "morning", None) for i in range(1000)]
    historical_rows = [child(f"old{i}", "gone") for i in range(20_000)]
    archived_rows = list(
        map(archived, [*historical_rows, *burst_rows[-1000:], burst_rows[-1]])
    )
    data = make_dataset(
        src_workflow=PARENTS,
        src_result=burst_rows + null_time_rows,
        lake_results=archived_rows,
    )
    logs = data.new_table("pages", PAGE_LOG_SCHEMA), data.clone("copy_log")
    window = between("2023-11-09 08:00:00", "2023-11-09 08:00:02")
    job = PagedBackfill(
        CHILD, data.source, data.lake, data.quarantine, *logs, window, page_size=2500
    )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        broadcast_row_count = count_broadcast_rows(
            spark, lambda: job.run(pages_per_write=1), tmp_path
        )
    assert values(job.page_log, "page_offset", "rejected_rows", "lake_rows") == [
        (0, 1000, 1500),
        (2500, 0, 2501),
    ]
    assert (
        data.lake.children.read().count() == 24_001
        and data.quarantine.children.read().count() == 1000
    )
    assert 0 < broadcast_row_count < len(burst_rows) / 10


def test_releases_corrected_rows_from_quarantine_to_lake(data):
    lake = data.empty_lake
    backfill(data.source, lake, data.quarantine, NOVEMBER)
    corrected_df = (
        data.read("src_result").filter("id = 'early'").withColumn("id", lit("undated"))
    )
    data.source.children.replace(corrected_df, ["id"])
    report = release_quarantined(data.quarantine, data.source, lake)
    assert values(report, "row_key", "action") == [
        ("overflowing", "unfit"),
        ("undated", "released"),
    ]
    assert keys(data.quarantine) == (["overflowing"], [])
    assert values(lake.children, "archive_day") == [date(2023, 11, 9)] * 3


def test_quarantine_log_entries_are_closed_only_after_rows_are_archived(make_dataset):
    rejected_keys = [
        ("child", "early"),
        ("parent", "morning"),
        ("parent", "undated"),
        ("parent", "purged"),
    ]
    entries = [
        archived(
            {
                "entry_id": entry_id,
                "entity": entity,
                "row_key": key,
                "quarantined_at": NOVEMBER.end,
            }
        )
        for entry_id, (entity, key) in enumerate(rejected_keys)
    ]
    data = make_dataset(
        src_workflow=PARENTS, src_result=CHILDREN, quarantine_log=entries
    )
    log = data.clone("quarantine_log")
    with stopped_at(data.lake.parents, "append"):
        release_logged(log, data.source, data.lake)
    assert keys(data.lake) == ([], ["early"]) and log.read().count() == 4

    actions_by_run = [
        values(release_logged(log, data.source, data.lake), "action") for _ in range(2)
    ]
    assert actions_by_run == [
        ["gone", "present", "released", "unfit"],
        ["gone", "unfit"],
    ]
    assert keys(data.lake) == (["morning"], ["early"])


def test_sweep_late_children_is_idempotent(make_dataset):
    data = make_dataset(src_result=CHILDREN, lake_workflows=[archived(PARENTS[0])] * 2)
    assert [
        sweep_late_children(data.source, data.lake, data.quarantine).appended(CHILD)
        for _ in range(2)
    ] == [1, 0]
    assert values(data.lake.children, "id") == ["early"]
    assert values(data.quarantine.children, "id") == ["undated"]


def test_validate_returns_valid_rows_or_raises_in_strict_mode(data):
    parents = data.read("src_workflow")
    quarantine = data.quarantine.parents
    valid_df = validate(PARENT, parents, quarantine)
    assert values(valid_df, "workflow_id") == ["morning", "night", "young"]
    assert [field.name for field in valid_df.schema if not field.nullable] == [
        "workflow_id",
        "create_time",
    ]

    with pytest.raises(InvalidRowsError, match="2 parent rows"):
        validate(PARENT, parents, quarantine, strict=True)
    assert values(quarantine, "workflow_id") == ["overflowing", "undated", "undated"]
    assert validate(PARENT, valid_df, quarantine, strict=True).count() == 3


def test_snapshot_round_trip_is_lossless(spark, awkward_folder):
    data = Dataset(spark, awkward_folder)
    children = data.read("src_result")
    snapshot = data.new_table(
        "snapshot", schema_of(**{f"column_{name}": TEXT for name in CHILD.columns})
    )
    assert [copy_snapshot(CHILD, data.source.children, snapshot) for _ in range(2)] == [
        children.count(),
        0,
    ]

    lake = data.new_table("lake", CHILD.lake_schema)
    quarantine = data.new_table(
        "refused", schema_of(snapshot_schema(CHILD), reason=TEXT)
    )
    load_snapshot_into_lake(
        CHILD, snapshot.read().toDF(*CHILD.columns), lake, quarantine
    )
    assert to_multiset(lake.read()) == to_multiset(
        to_lake(CHILD, children.filter("create_time IS NOT NULL"), DEFAULT_ZONE)
    )


def test_snapshot_load_quarantines_null_and_malformed_timestamps(spark, data):
    # The malformed timestamps are synthetic test data.
    valid_ts = "2023-01-02 03:04:05.12"
    timestamps = {
        "sound": (valid_ts, None),
        "missing": (None, valid_ts),
        "garbled": ("soon", valid_ts),
        "edit": (valid_ts, "2023-13-01"),
    }
    rows = [
        {"id": key, "create_time": create_time, "update_time": update_time}
        for key, (create_time, update_time) in timestamps.items()
    ]
    snapshot = spark.createDataFrame(rows, snapshot_schema(CHILD))
    lake = data.lake.children
    quarantine = data.new_table("refused", schema_of(snapshot.schema, reason=TEXT))

    assert [
        load_snapshot_into_lake(CHILD, snapshot, lake, quarantine) for _ in range(2)
    ] == [1, 0]
    assert values(quarantine, "id", "create_time", "reason") == [
        ("edit", valid_ts, "unreadable_update_time"),
        ("garbled", "soon", "unreadable_create_time"),
        ("missing", None, "null_create_time"),
    ]
