"""Tests for Spark session settings scoped to individual job steps."""

from __future__ import annotations

import time
from pathlib import Path

from lakeward.session import SHUFFLE_CLEANUP_SETTING, materialize, short_lived_shuffles


def test_shuffle_files_are_cleaned_up_after_materialization(spark):
    block_manager = spark.sparkContext._jsc.sc().env().blockManager()
    local_dirs = [
        Path(java_dir.getPath())
        for java_dir in block_manager.diskBlockManager().localDirs()
    ]

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.rglob("shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    with short_lived_shuffles(spark):
        materialized_df = materialize(spark.range(1000).repartition(4, "id"))
    assert len(materialized_df.collect()) == 1000
    # Poll because Spark removes shuffle files asynchronously.
    deadline = time.monotonic() + 2
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= initial_files
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
