"""Query cost tests: a single-day job should shuffle only that day's rows, regardless of history size."""

from __future__ import annotations

import pytest
from lakeward.sources.queries import lake_sql_scan
from tests.awkward_data import write_tables
from tests.helpers import archived, between, child, parent, get_query_plan

HISTORY_ROWS = 20_000
DAY = between("2023-11-09", "2023-11-10")


@pytest.fixture(scope="module")
def long_history(tmp_path_factory):
    """Write 20 parent-child pairs for the target day (half archived), 20 expired pairs and HISTORY_ROWS others."""
    timestamps = (
        ["2023-11-09 10:00"] * 20
        + ["2023-09-10 10:00"] * 20
        + ["2023-10-01 10:00"] * HISTORY_ROWS
    )
    parents = [parent(f"p{i}", timestamp) for i, timestamp in enumerate(timestamps)]
    children = [
        child(f"c{i}", f"p{i}", timestamp) for i, timestamp in enumerate(timestamps)
    ]
    lake_tables = {
        "lake_workflows": list(map(archived, parents[10:])),
        "lake_results": list(map(archived, children[10:])),
    }
    return write_tables(
        tmp_path_factory.mktemp("history"),
        {"src_workflow": parents, "src_result": children, **lake_tables},
    )


def test_lake_sql_scan_reads_child_table_once(spark, no_broadcast, long_history):
    assert (
        get_query_plan(lake_sql_scan(spark, long_history)).count(
            "ReadSchema: struct<id:"
        )
        == 1
    )
