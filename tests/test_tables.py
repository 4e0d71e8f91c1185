"""Tests for write validation and atomicity in Parquet and catalog tables."""

from __future__ import annotations

from datetime import date
from itertools import count
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import StructField, StructType

from lakeward.entities import DATE, INT, TEXT
from lakeward.session import CHECKPOINT_SETTING, materialize, scratch_path
from lakeward.sources import parquet
from lakeward.sources.catalog import CatalogTable, create_database, run_sql
from lakeward.sources.folders import Folder
from lakeward.sources.parquet import ParquetTable, escape_glob
from lakeward.sources.streams import kafka_messages
from tests.helpers import list_data_files, get_query_plan, stopped_at, values

SCHEMA = StructType(
    [StructField("id", TEXT, False), StructField("n", INT), StructField("day", DATE)]
)
MONDAY = date(2023, 12, 4)
TUESDAY = date(2023, 12, 5)


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(
        list(records), "id string, n int, day date"
    ).coalesce(1)


@pytest.fixture(params=[None, "day"], ids=["flat", "partitioned"])
def table(request, spark, tmp_path):
    return ParquetTable(
        spark,
        str(tmp_path / "odd name [1] %20 回放"),
        SCHEMA,
        partition_by=request.param,
    )


def test_append_matches_by_name_and_insert_by_position(table, rows):
    assert table.append(rows(("a", 1, MONDAY)).select("day", "n", "id")) == 1
    assert table.insert(rows(("a", 2, None)).toDF("x", "y", "z")) == 1
    assert values(table, *table.columns) == [("a", 1, MONDAY), ("a", 2, None)]


def test_schema_violation_rejects_entire_batch(table, rows):
    batch_df = rows(("a", 1, MONDAY))
    for invalid_df in (
        batch_df.drop("n"),
        batch_df.withColumn("extra", lit(1)),
        batch_df.withColumn("n", lit(3.7)),
    ):
        with pytest.raises(ValueError, match="columns"):
            table.append(invalid_df)
    with pytest.raises(ValueError, match="columns"):
        table.insert(batch_df.drop("n"))
    with pytest.raises(Exception, match="required column id is null"):
        table.append(rows(("a", 1, MONDAY), (None, 2, MONDAY)))
    assert table.read().isEmpty()


def test_append_new_treats_nulls_as_equal(table, rows):
    batch_df = rows(("a", None, MONDAY), ("a", 1, MONDAY))
    assert [table.append_new(batch_df, ["id", "n"]) for _ in range(2)] == [2, 0]


def test_upsert_and_delete_rewrite_only_matching_partitions_and_are_visible_to_external_readers(
    spark, table, rows
):
    table.append(rows(("kept", 0, MONDAY)))
    initial_files = list_data_files(table)
    table.append(
        rows(
            ("a", 1, TUESDAY),
            ("a", 2, TUESDAY),
            ("a ", 3, TUESDAY),
            ("b", 4, None),
            ("c", 5, None),
        )
    )

    table.replace(rows(("a", 9, MONDAY), ("new", 9, MONDAY)), on=["id"])
    assert (
        table.delete(rows(("b", 0, None), ("b", 0, None), (None, 0, None)).select("id"))
        == 1
    )
    assert values(table, *table.columns) == [
        ("a", 9, MONDAY),
        ("a ", 3, TUESDAY),
        ("c", 5, None),
        ("kept", 0, MONDAY),
        ("new", 9, MONDAY),
    ]
    assert (set(initial_files) < set(list_data_files(table))) == bool(
        table.partition_by
    )
    assert values(
        spark.read.parquet(escape_glob(table.path)), *table.columns
    ) == values(table, *table.columns)


def test_table_can_be_emptied_and_repopulated(spark, table, rows):
    table.append(rows(("a", 1, MONDAY)))
    assert table.delete(table.read().select("id")) == 1
    assert (
        table.read().isEmpty()
        and spark.read.schema(SCHEMA).parquet(escape_glob(table.path)).isEmpty()
    )
    table.append(rows(("b", 1, MONDAY)))
    assert values(table, "id") == ["b"]


def test_failure_before_commit_leaves_table_unchanged(spark, table, rows):
    table.append(rows(("a", 1, MONDAY), ("b", 2, MONDAY)))
    with stopped_at(table, "_publish"):
        table.replace(rows(("a", 9, MONDAY)), on=["id"])
    reopened = ParquetTable(spark, table.path, SCHEMA, table.partition_by)
    assert values(reopened, "id", "n") == [("a", 1), ("b", 2)]


def test_concurrent_write_conflict_raises_instead_of_dropping_rows(spark, table, rows):
    concurrent_writer = ParquetTable(spark, table.path, SCHEMA, table.partition_by)

    def inject_concurrent_write(batch_df):
        concurrent_writer.append(rows(("rival", 1, MONDAY)))
        return batch_df

    with mock.patch.object(table, "conform", inject_concurrent_write), pytest.raises(
        RuntimeError, match="another job"
    ):
        table.append(rows(("slow", 1, MONDAY)))
    assert values(table, "id") == ["rival"]


def test_write_is_atomic_when_interrupted_at_any_rename(spark, table, rows):
    table.append(rows(("a", 0, MONDAY), ("b", 0, TUESDAY), ("kept", 0, TUESDAY)))
    original_move = Folder.move
    for fail_at in count(1):
        remaining_moves = iter(range(fail_at - 1))

        def move_or_fail(*args):
            next(remaining_moves)
            original_move(*args)

        try:
            with mock.patch.object(Folder, "move", move_or_fail):
                table.replace(
                    rows(("a", fail_at, TUESDAY), ("b", fail_at, MONDAY)), on=["id"]
                )
            break
        except StopIteration:
            reopened, expected_n = ParquetTable(
                spark, table.path, SCHEMA, table.partition_by
            ), (fail_at if fail_at > 1 else 0)
            assert values(reopened, "id", "n") == [
                ("a", expected_n),
                ("b", expected_n),
                ("kept", 0),
            ]
    assert fail_at > 6


def test_reader_waits_for_in_progress_commit_and_completes_abandoned_commit(
    spark, table, rows, monkeypatch
):
    reader = ParquetTable(spark, table.path, SCHEMA, table.partition_by)
    with stopped_at(table, "_switch"):
        table.append(rows(("slow", 1, MONDAY)))
    with mock.patch.object(parquet, "time") as mock_time, mock.patch.object(
        reader, "_switch", side_effect=AssertionError
    ):
        mock_time.sleep.side_effect = lambda _: table._switch()
        assert values(reader, "id") == ["slow"]

    with stopped_at(table, "_switch"):
        table.append(rows(("killed", 1, MONDAY)))
    monkeypatch.setattr(parquet, "SWITCH_SECONDS", 0)
    assert values(reader, "id") == ["killed", "slow"]


def test_repeated_upserts_do_not_accumulate_small_files(table, rows):
    file_counts = []
    for i in range(4):
        table.replace(rows(("hot", i, MONDAY), (f"new{i}", i, MONDAY)), on=["id"])
        file_counts.append(len(list_data_files(table)))
    assert file_counts == [1, 2, 2, 2]


def test_partitions_are_pruned(spark, tmp_path, rows):
    table = ParquetTable(spark, str(tmp_path), SCHEMA, partition_by="day")
    table.append(rows(("a", 1, MONDAY), ("b", 1, TUESDAY)))
    assert sorted(Path(file).parent.name for file in list_data_files(table)) == [
        "day=2023-12-04",
        "day=2023-12-05",
    ]
    assert "PartitionFilters: [isnotnull(day" in get_query_plan(
        table.read().filter(col("day") == MONDAY)
    )


def test_modifying_clone_leaves_source_unchanged(spark, tmp_path, rows):
    source_path = str(tmp_path / "original")
    rows(("a", 1, MONDAY), ("b", 2, MONDAY)).write.parquet(source_path)
    clone = ParquetTable(spark, str(tmp_path / "clone"), SCHEMA, clone_of=source_path)
    before_delete_df = clone.read()
    clone.delete(rows(("a", 0, None)).select("id"))
    assert values(clone, "id") == ["b"]
    assert (
        values(before_delete_df, "id")
        == values(spark.read.parquet(source_path), "id")
        == ["a", "b"]
    )


def test_cloning_partitioned_source_is_rejected(spark, tmp_path, rows):
    source_path = str(tmp_path / "original")
    rows(("a", 1, MONDAY)).write.partitionBy("day").parquet(source_path)
    with pytest.raises(ValueError, match="partitioned"):
        ParquetTable(spark, str(tmp_path / "clone"), SCHEMA, clone_of=source_path)


def test_catalog_table_supports_appends_and_parameterized_sql(spark, tmp_path, rows):
    table = CatalogTable.register(
        spark, f"{create_database(spark, str(tmp_path))}.things", SCHEMA
    )
    assert (
        table.append(
            rows(("o'1", 1, MONDAY), ("b", 2, MONDAY)).select("day", "n", "id")
        )
        == 2
    )
    assert table.append_new(rows(("b", 3, MONDAY), ("c", 4, MONDAY)), ["id"]) == 1

    views = {"chosen": "SELECT * FROM IDENTIFIER(:table) WHERE id <> :unwanted"}
    result_df = run_sql(
        spark, "SELECT n FROM chosen", {"table": table.name, "unwanted": "o'1"}, views
    )
    assert values(result_df, "n") == [2, 4]


def test_unsupported_merge_leaves_catalog_table_unchanged(spark, tmp_path, rows):
    table = CatalogTable.register(
        spark, f"{create_database(spark, str(tmp_path))}.things", SCHEMA
    )
    batch_df = rows(("a", 1, MONDAY))
    table.append(batch_df)
    for operation in (
        lambda: table.delete(batch_df.select("id")),
        lambda: table.replace(batch_df, on=["id"]),
    ):
        with pytest.raises(
            Exception,
            match="(?i)MERGE INTO TABLE.*not support|not support.*MERGE INTO TABLE",
        ):
            operation()
    assert values(table, "id") == ["a"]


def test_kafka_records_become_messages_with_distinct_ids(spark):
    schema = "partition int, offset long, value binary"
    records_df = spark.createDataFrame(
        [(0, 1, b"{}"), (1, 1, None), (1, 0, b"x")], schema
    )
    messages_df = kafka_messages(
        records_df.withColumn("timestamp", current_timestamp())
    )
    assert values(messages_df, "message_id", "payload") == [
        (1, "x"),
        (65536, "{}"),
        (65537, None),
    ]


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:").strip("/") in file


def test_scratch_path_does_not_fall_back_to_local_directory_on_cluster():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(session)
