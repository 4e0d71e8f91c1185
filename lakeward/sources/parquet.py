"""A table stored as a plain Parquet directory, readable by any engine, for deployments without ``MERGE`` support.

Overwriting Parquet in place loses data if the job fails midway, so each write is staged next to the data and
then committed by renaming. The next reader or writer completes an interrupted commit. Replaced partitions are kept
under ``_retired``; files are never deleted.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit
from pyspark.sql.types import DateType, StructType

from lakeward.operators.joins import exclude_keys, narrow_to, skew_join
from lakeward.session import absolute_path, is_broadcastable, materialize_for_size_stats
from lakeward.sources.folders import Folder
from lakeward.sources.table import Table, write_and_count

ROWS_PER_FILE = 2_000_000
# A commit takes only a few renames. If it is still pending after this timeout, assume its job was killed.
SWITCH_SECONDS = 300

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WHOLE_TABLE = "*"


class ParquetTable(Table):
    """A Parquet table at ``path``, optionally partitioned by the date column ``partition_by``.

    Deleting or replacing rows rewrites the affected partitions, so a frequently updated table should be
    partitioned. ``clone_of`` points to existing Parquet data to use as the initial contents; it is never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        clone_of: str | None = None,
    ) -> None:
        if clone_of and (
            partition_by
            or any("=" in name for name in Folder(spark, clone_of).entries())
        ):
            raise ValueError(
                "neither a clone nor its original can be partitioned; append the rows to a new table"
            )
        if partition_by and schema[partition_by].dataType != DateType():
            raise ValueError(
                "a table is partitioned by a date, whose text is safe as the name of a folder"
            )
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self.path = absolute_path(spark, path)
        self._folder = Folder(spark, self.path)
        self._original = clone_of and absolute_path(spark, clone_of)
        self._last_write: str | None = None
        self._rows: DataFrame | None = None

    def read(self) -> DataFrame:
        """Return a snapshot of the table. It excludes later appends and becomes invalid if its files are rewritten."""
        self._refresh()
        if self._rows is None:
            self._rows = self._open(self._locations())
        return self._rows

    def append(self, df: DataFrame) -> int:
        staging_dir = self._new_stage()
        if row_count := self._write(self.conform(df), staging_dir):
            self._publish(staging_dir, replaced=[])
        return row_count

    def delete(self, keys: DataFrame) -> int:
        staging_dir = self._new_stage()
        if match_counts := self._stage_without(
            materialize_for_size_stats(self._unedited(keys)), staging_dir
        ):
            self._publish(staging_dir, replaced=list(match_counts))
        return sum(match_counts.values())

    def replace(self, df: DataFrame, on: Sequence[str]) -> None:
        staging_dir = self._new_stage()
        if self._write(self.conform(df), staging_dir):
            match_counts = self._locations() and self._stage_without(
                self._staged(staging_dir).select(*on), staging_dir
            )
            self._publish(staging_dir, replaced=list(match_counts))

    def _stage_without(self, keys: DataFrame, staging_dir: str) -> dict[str, int]:
        """Stage the affected partitions without the rows matching ``keys``; return the match count per partition."""
        join_keys = keys.columns
        existing_df = self.read()
        partition = lit(_WHOLE_TABLE)
        if self.partition_by:
            partition_value = coalesce(
                col(self.partition_by).cast("string"), lit(_NULL_PARTITION)
            )
            partition = concat(lit(f"{self.partition_by}="), partition_value)
        candidates_df = narrow_to(
            existing_df.select(*join_keys, partition.alias("_partition")),
            keys,
            join_keys[0],
        )
        match_counts = dict(
            skew_join(candidates_df, keys.distinct(), join_keys, "left_semi")
            .groupBy("_partition")
            .count()
            .collect()
        )
        if match_counts:
            retained_df = exclude_keys(
                existing_df.filter(partition.isin(list(match_counts))), keys
            )
            self._write(
                (
                    retained_df.coalesce(1)
                    if is_broadcastable(existing_df) and not self.partition_by
                    else retained_df
                ),
                staging_dir,
            )
        return match_counts

    def _write(self, df: DataFrame, staging_dir: str) -> int:
        partition_columns = [self.partition_by] if self.partition_by else []
        if partition_columns and is_broadcastable(df):
            df = df.repartition(
                self.spark.sparkContext.defaultParallelism, *partition_columns
            )
        elif partition_columns:
            # Rebalancing avoids small files while splitting partitions that are too large for one task.
            df = df.hint("rebalance", *partition_columns)

        def write_parquet(observed_df: DataFrame) -> None:
            writer = observed_df.write.mode("append").option(
                "maxRecordsPerFile", ROWS_PER_FILE
            )
            writer.partitionBy(*partition_columns).parquet(
                f"{self.path}/{staging_dir}/rows"
            )

        return write_and_count(df, write_parquet)

    def _publish(self, staging_dir: str, replaced: list[str]) -> None:
        """Commit a staged write. The rename to ``_pending`` is the commit point."""
        if self._folder.read("_last_write") != self._last_write or self._folder.exists(
            "_pending"
        ):
            raise RuntimeError(
                f"another job wrote to {self.path} meanwhile; nothing was changed"
            )
        self._folder.write(f"{staging_dir}/to_retire", json.dumps(replaced))
        self._folder.move(staging_dir, "_pending")
        self._switch()

    def _switch(self) -> None:
        """Move the replaced data out and the pending data into place. Each step is safe to retry after a failure."""
        folder = self._folder
        try:
            if replaced := json.loads(folder.read("_pending/to_retire") or "[]"):
                for name in (
                    filter(folder.exists, replaced)
                    if self.partition_by
                    else folder.files()
                ):
                    folder.move(name, f"_pending/old/{name}")
                folder.write("_rewritten", "")
                folder.move("_pending/to_retire", "_pending/retired")
            folder.merge("_pending/rows", ".")
            folder.write("_last_write", write_id := uuid.uuid4().hex)
            folder.move("_pending", f"_retired/{write_id}")
        except BaseException:
            folder.write("_pending/abandoned", "")
            raise

    def _refresh(self) -> None:
        """Wait for an in-progress commit or complete an abandoned one, then invalidate the cached snapshot if stale."""
        folder = self._folder
        while (age := folder.age("_pending")) is not None:
            if age > SWITCH_SECONDS or folder.exists("_pending/abandoned"):
                self._switch()
            else:
                time.sleep(0.1)
        if (last_write := folder.read("_last_write")) != self._last_write:
            self._last_write, self._rows = last_write, None

    def _new_stage(self) -> str:
        self._refresh()
        return f"_staged/{uuid.uuid4().hex}"

    def _staged(self, staging_dir: str) -> DataFrame:
        return self._open([f"{self.path}/{staging_dir}/rows"])

    def _locations(self) -> list[str]:
        original_paths = (
            [self._original]
            if self._original and not self._folder.exists("_rewritten")
            else []
        )
        return original_paths + (
            [self.path] if self._last_write or self._folder.entries() else []
        )

    def _open(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return (
            self.spark.read.schema(self.schema)
            .parquet(*map(escape_glob, paths))
            .select(self.columns)
        )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
