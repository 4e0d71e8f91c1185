"""Test time ranges, slices, pagination and gap detection with handwritten cases."""

from __future__ import annotations

from datetime import UTC, date

import pytest
from pyspark.sql.functions import format_string

from lakeward.functions.times import HOUR, add_seconds, wall_time_literal
from lakeward.plans.gaps import find_gaps
from lakeward.plans.grids import TimeGrid
from lakeward.plans.ranges import TimeRange
from lakeward.sources.dataset import HISTORY, PURGE_RANGE, Dataset
from tests.helpers import at, between, parent, get_query_plan, values

ONE_HOUR = between("2023-09-17 00:00", "2023-09-17 01:00")


def create_parents_df(spark, row_count: int, offset_seconds):
    create_time = add_seconds(wall_time_literal(ONE_HOUR.start), offset_seconds)
    return spark.range(row_count).select(
        format_string("k%06d", "id").alias("workflow_id"),
        create_time.alias("create_time"),
    )


def test_range_is_half_open(make_dataset):
    timestamps = [
        "2023-09-16 23:59:59.999999",
        "2023-09-17 00:00",
        "2023-09-17 00:59:59.999999",
        "2023-09-17 01:00",
        None,
    ]
    dataset = make_dataset(
        src_workflow=[
            parent(str(i), timestamp) for i, timestamp in enumerate(timestamps)
        ]
    )
    assert values(
        dataset.read("src_workflow").filter(ONE_HOUR.holds()), "workflow_id"
    ) == ["1", "2"]


def test_time_range_factory_methods():
    assert TimeRange.aged_day(date(2023, 12, 10), 30) == between(
        "2023-11-09", "2023-11-10"
    )
    assert TimeRange.aged_day(date(2023, 12, 10), 90, days=3) == between(
        "2023-09-08", "2023-09-11"
    )
    assert TimeRange.closed_days("2023-11-08") == between(
        "2023-11-08", "2023-11-09 23:59:59.000001"
    )
    assert len(TimeGrid(TimeRange.of_dates(date(2023, 12, 5), date(2023, 12, 6)))) == 48


@pytest.mark.parametrize(
    "text",
    ["20231108", "2023-11-8", "2023-13-01", "2023-11-08 00:00", "2023-11-08\n", ""],
)
def test_rejects_malformed_date(text):
    with pytest.raises(ValueError):
        TimeRange.closed_days(text)


@pytest.mark.parametrize(
    "end",
    [None, ONE_HOUR.start, ONE_HOUR.start - HOUR, ONE_HOUR.end.replace(tzinfo=UTC)],
)
def test_rejects_invalid_range(end):
    with pytest.raises(ValueError):
        TimeRange(ONE_HOUR.start, end)


def test_last_slice_is_truncated_to_range_end(spark):
    grid = TimeGrid(between("2023-11-20 17:08", "2023-11-20 19:00"))
    expected = [
        between("2023-11-20 17:08", "2023-11-20 18:08"),
        between("2023-11-20 18:08", "2023-11-20 19:00"),
    ]
    assert list(grid) == expected
    assert values(grid.slices(spark), "slice_start", "slice_end") == [
        (interval.start, interval.end) for interval in expected
    ]


@pytest.mark.parametrize("parts", [1, 7, 11])
def test_equal_slices_cover_the_range(parts):
    slices = list(TimeGrid.equal(PURGE_RANGE, parts))
    assert (len(slices), slices[0].start, slices[-1].end) == (
        parts,
        PURGE_RANGE.start,
        PURGE_RANGE.end,
    )


def test_find_gaps_returns_maximal_uncovered_intervals(make_dataset):
    start = ONE_HOUR.start
    logged_slices = [
        (*hours, "done") for hours in [(-1, 1), (1, 2), (4, 7), (5, 6), (3, 3), (9, 8)]
    ] + [(2, 4, None)]
    base_entry = {"entity": "parent", "logged_at": start}
    copy_log = [
        dict(
            base_entry,
            log_id=i,
            slice_start=start + lower * HOUR,
            slice_end=start + upper * HOUR,
            outcome=outcome,
        )
        for i, (lower, upper, outcome) in enumerate(logged_slices)
    ]
    gaps_df = find_gaps(
        make_dataset(copy_log=copy_log).read("copy_log"),
        TimeRange(start, start + 10 * HOUR),
    )
    gap_hours = sorted(
        (entity, (lower - start) // HOUR, (upper - start) // HOUR)
        for entity, lower, upper in gaps_df.collect()
    )
    assert gap_hours == [("child", 0, 10), ("parent", 2, 4), ("parent", 7, 10)]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, given_tables):
    dataset = Dataset(spark, given_tables / "sf0.001")
    for table, predicate in (
        ("src_workflow", HISTORY.holds()),
        ("lake_workflows", HISTORY.holds_instant("Asia/Tokyo")),
    ):
        plan = get_query_plan(
            dataset.read(table).filter(predicate).select("workflow_id")
        )
        assert (
            "GreaterThanOrEqual(create_time" in plan and "LessThan(create_time" in plan
        )
        assert "workflow_input" not in plan
