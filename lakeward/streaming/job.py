"""Run streaming jobs with idempotent table writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakeward.operators.copies import get_latest_records
from lakeward.session import materialize
from lakeward.sources.table import Table

CHECKPOINT_INTERVAL = "3 seconds"


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its micro-batch handler.

    Spark records completed batches in the checkpoint and replays an incomplete batch after a restart, so
    ``apply`` must be idempotent.
    """

    stream: DataFrame
    apply: Callable[[DataFrame], None]

    def start(
        self, checkpoint: str, interval: str = CHECKPOINT_INTERVAL
    ) -> StreamingQuery:
        """Start a query that runs until stopped, with one micro-batch and one checkpoint per trigger interval."""
        return self._writer(checkpoint).trigger(processingTime=interval).start()

    def drain(self, checkpoint: str) -> None:
        """Process all data available since the last checkpoint, then stop."""
        self._writer(checkpoint).trigger(availableNow=True).start().awaitTermination()

    def _writer(self, checkpoint: str) -> DataStreamWriter:
        def process_batch(batch: DataFrame, _: int) -> None:
            batch.persist()
            try:
                if batch.count():
                    self.apply(batch)
            finally:
                batch.unpersist()

        return self.stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", checkpoint
        )


def drain_to_files(stream: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Append all available data to a Parquet directory exactly once, and return the directory's full contents."""
    writer = stream.writeStream.format("parquet").option(
        "checkpointLocation", checkpoint
    )
    writer.trigger(availableNow=True).start(path).awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def at_least_batch_min(rows: DataFrame, column: str) -> Column:
    """Return a predicate that checks whether ``column`` is at least its minimum value in ``rows``.

    Changes arrive roughly in order, so this filter lets a scan skip nearly all older files using file statistics.
    """
    return col(column) >= rows.agg(F.min(column)).scalar()


def append_if_absent(
    table: Table, rows: DataFrame, dedup_keys: Sequence[str], may_repeat: bool = True
) -> None:
    """Append rows whose ``dedup_keys`` are not already in the table. The first key must be the stream position.

    Set ``may_repeat=False`` to avoid a shuffle if ``rows`` is already unique on ``dedup_keys``.
    """
    dedup_keys = list(dedup_keys)
    existing_keys = (
        table.read().filter(at_least_batch_min(rows, dedup_keys[0])).select(dedup_keys)
    )
    incoming = rows.select(table.columns)
    table.append(
        (incoming.dropDuplicates(dedup_keys) if may_repeat else incoming).join(
            existing_keys, dedup_keys, "left_anti"
        )
    )


def filter_newer_versions(
    table: Table, rows: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, unless the table already has the same or a newer version.

    A stored row with a null version is treated as the oldest.
    """
    recent_rows = table.read().filter(at_least_batch_min(rows, version_columns[0]))
    stored_versions = recent_rows.select(
        col(key).alias("_key"), struct(*version_columns).alias("_version")
    )
    is_outdated = (col(key) == col("_key")) & (
        struct(*version_columns) <= col("_version")
    )
    return get_latest_records(rows, [key], version_columns).join(
        stored_versions, is_outdated, "left_anti"
    )


def upsert(
    table: Table,
    rows: DataFrame,
    key: str,
    version_columns: Sequence[str] = ("seq",),
    versions: Table | None = None,
) -> None:
    """Upsert the latest version of each key, replacing its stored rows. Replayed and stale rows are ignored.

    A table without ``version_columns`` requires a ``versions`` table, to which the key and version of each applied
    row are appended. That write comes second, so a batch interrupted between the two writes is reapplied on replay.
    """
    if set(version_columns) <= set(table.columns):
        table.replace(
            filter_newer_versions(
                table, rows.select(table.columns), key, version_columns
            ),
            on=[key],
        )
    elif versions:
        newer_rows = materialize(
            filter_newer_versions(versions, rows, key, version_columns)
        )
        table.replace(newer_rows.select(table.columns), on=[key])
        versions.append(newer_rows.select(versions.columns))
    else:
        raise ValueError(
            f"to tell newer changes from older ones, a table needs {list(version_columns)} or a table of versions"
        )
