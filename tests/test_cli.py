"""End-to-end CLI tests that run typical operator command sequences against a small site."""

from __future__ import annotations

import json
import re
from datetime import date
from pathlib import Path

import pytest

from lakeward.cli import FOUND_PROBLEMS, main
from lakeward.config import Site, read_settings
from lakeward.entities import CHILD, PARENT
from lakeward.functions.times import to_micros
from tests.helpers import ARCHIVABLE_TIME, at, change, child, keys, parent, values

AUTUMN_RANGE_ARGS = "--start 2023-09-01 --end 2023-12-01"


@pytest.fixture
def data(make_dataset):
    return make_dataset(
        src_workflow=[parent("expired", "2023-09-10 12:00"), parent("aged")],
        src_result=[child("e1", "expired"), child("a1", "aged")],
        workflow_changes=[change(1, "u", after=parent("aged", log="edited"))],
    )


@pytest.fixture
def config(data, tmp_path):
    path = tmp_path / "site.toml"
    path.write_text(f"""
        state = "{tmp_path}/state"
        lake.path = "{tmp_path}/lake"
        [source]
        path = "{tmp_path}/source"
        parents = "{data.location("src_workflow")}"
        children = "{data.location("src_result")}"
    """)
    return path


@pytest.fixture
def run(spark, config):
    return lambda command, *extra_args: main(
        ["--config", str(config), *command.split(), *extra_args], spark
    )


@pytest.fixture
def site(spark, config):
    return Site(spark, read_settings(config))


def test_archive_check_purge_and_restore(run, site, tmp_path, capsys):
    assert run("archive --as-of 2023-12-10") == 0
    assert (
        run(f"check-counts {AUTUMN_RANGE_ARGS} --output {tmp_path}/days")
        == FOUND_PROBLEMS
    )
    assert values(
        site.spark.read.parquet(f"{tmp_path}/days"), "entity", "lake_rows"
    ) == [("child", 0), ("parent", 0)]
    assert run("check-fields --entity child --lake-rows-only") == 0

    run(f"backfill {AUTUMN_RANGE_ARGS} --step-days 60")
    assert (
        run(f"check-counts {AUTUMN_RANGE_ARGS}")
        == run("check-fields --entity parent")
        == 0
    )

    run("purge --as-of 2023-12-10 --execute")
    assert "deleted 1 parents and 1 children" in capsys.readouterr().out
    assert keys(site.source) == (["aged"], ["a1"])

    (tmp_path / "keys.txt").write_text("expired\n")
    run(f"restore --keys {tmp_path}/keys.txt")
    assert keys(site.source) == keys(site.lake) == (["aged", "expired"], ["a1", "e1"])


@pytest.mark.parametrize(
    "command", ["purge", "purge-overdue", "daily", "purge-verified"]
)
def test_nothing_is_deleted_without_execute(run, site, command):
    run(f"backfill-resume {AUTUMN_RANGE_ARGS}")
    date_args = (
        "--start 2023-09-10 --end 2023-09-11"
        if command == "purge-verified"
        else "--as-of 2023-12-10"
    )
    run(f"{command} {date_args}")
    assert keys(site.source) == (["aged", "expired"], ["a1", "e1"])
    run(f"{command} {date_args} --execute")
    assert keys(site.source) == (["aged"], ["a1"])


@pytest.mark.parametrize(
    "command",
    [
        "purge --start 2023-09-01 --execute",
        "purge --as-of 2023-09-10 --retention-days -1 --execute",
        "purge-verified --execute",
        f"purge-verified {AUTUMN_RANGE_ARGS} --execute --output .",
        "check-fields --entity chlid",
    ],
)
def test_invalid_arguments_exit_without_modifying_source(run, site, command):
    with pytest.raises(SystemExit, match="2"):
        run(command)
    assert keys(site.source) == (["aged", "expired"], ["a1", "e1"])


def test_cdc_and_maintenance_commands_share_lake_tables(run, site, data, tmp_path):
    assert (
        run(f"backfill-hourly --entity parent {AUTUMN_RANGE_ARGS}")
        == run("sweep-late")
        == 0
    )
    data.read("workflow_changes").write.parquet(f"{tmp_path}/inbox")
    run(f"capture --entity parent --inbox {tmp_path}/inbox --once")
    assert values(site.lake.parents, "workflow_id", "log", "seq") == [
        ("aged", "edited", 1),
        ("expired", None, None),
    ]
    assert run("check-fields --entity parent") == FOUND_PROBLEMS

    assert (
        run("merge-edits --since 2023-01-01")
        == run("refresh-days")
        == run("check-fields --entity parent")
        == 0
    )
    assert run("refile-children") == 0
    site.lake.parents.delete(
        data.read("src_workflow").filter("workflow_id = 'aged'").select("workflow_id")
    )
    commands = (
        f"repair {AUTUMN_RANGE_ARGS}",
        "deduplicate",
        f"snapshot --target {tmp_path}/copy",
        "check-fields",
    )
    for command in commands:
        assert run(f"{command} --entity parent") == 0
    statement = "SELECT id FROM lake_results JOIN lake_workflows ON workflow_id = workflow_id_id"
    run(f"sql --output {tmp_path}/answer", statement)
    assert values(site.spark.read.parquet(f"{tmp_path}/answer"), "id") == ["a1", "e1"]


@pytest.mark.parametrize("entity", [PARENT, CHILD], ids=["parents", "children"])
def test_raw_message_updates_row_and_preserves_partition(
    run, site, make_dataset, tmp_path, entity
):
    # Synthetic message. Its after image is valid for both tables because unknown fields are ignored.
    after_image = {
        "workflow_id": "aged",
        "id": "a1",
        "workflow_id_id": "aged",
        "create_time": to_micros(at(ARCHIVABLE_TIME)),
    }
    message = {
        "message_id": 1,
        "payload": json.dumps({"seq": 7, "op": "u", "after": after_image}),
    }
    make_dataset(result_messages=[message]).read("result_messages").write.parquet(
        f"{tmp_path}/inbox"
    )
    run(f"backfill {AUTUMN_RANGE_ARGS}")
    run(f"capture --entity {entity.name} --inbox {tmp_path}/inbox --raw --once")
    assert values(site.lake[entity], "seq", "archive_day") == [
        (None, date(2023, 9, 10)),
        (7, date(2023, 11, 9)),
    ]


@pytest.mark.parametrize("command", ["backfill", "backfill-resume"])
def test_backfill_fills_gaps(run, command):
    gaps_command = f"backfill-gaps {AUTUMN_RANGE_ARGS}"
    assert [
        run(gaps_command),
        run(f"{command} {AUTUMN_RANGE_ARGS}"),
        run(gaps_command),
    ] == [FOUND_PROBLEMS, 0, 0]


def test_paginated_backfill_resumes_after_last_page(run, site, capsys):
    check_command = f"check-range {AUTUMN_RANGE_ARGS} --entities parent"
    run(f"backfill-pages {AUTUMN_RANGE_ARGS} --entity parent --max-pages 1000")
    assert "1184 pages remain" in capsys.readouterr().out and keys(site.lake) == (
        ["expired"],
        [],
    )
    assert [
        run(check_command),
        run(f"backfill-pages {AUTUMN_RANGE_ARGS} --entity parent"),
        run(check_command),
    ] == [FOUND_PROBLEMS, 0, 0]
    assert run("release") == 0


def test_report_is_saved_without_truncation(spark, run, capsys):
    run("sql", "SELECT repeat('x', 100) AS text FROM range(21)")
    count, path = re.search(
        r"all (\d+) rows are in (.+)", capsys.readouterr().out
    ).groups()
    assert (
        count == "21" and values(spark.read.parquet(path), "text") == ["x" * 100] * 21
    )


def test_orphans_are_deleted_only_with_execute(run, site):
    site.source.parents.delete(site.source.parents.read().select("workflow_id"))
    run("purge-orphans --as-of 2024-12-10")
    assert keys(site.source) == ([], ["a1", "e1"]) and keys(site.lake) == ([], [])
    run("purge-orphans --as-of 2024-12-10 --execute")
    assert keys(site.source) == ([], []) and keys(site.lake) == ([], ["a1", "e1"])


def test_example_config_reads_password_from_environment(spark, monkeypatch):
    # Dummy password; no connection is opened.
    monkeypatch.setenv("SOURCE_PASSWORD", "made-up")
    site = Site(
        spark, read_settings(Path(__file__).parent.parent / "site.example.toml")
    )
    assert site.source.parents.database.options["password"] == "made-up"
