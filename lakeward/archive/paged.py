"""Paginated backfill that logs each completed page, so a restart resumes at the next one, even mid-slice."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
    xxhash64,
)

from lakeward.archive.backfill import log_slices
from lakeward.archive.loading import assign_actions, load
from lakeward.entities import BIGINT, INT, TEXT, WALL_TIME, Entity, schema_of
from lakeward.functions.times import DEFAULT_ZONE, seconds_between, wall_time_literal
from lakeward.functions.values import integer_divide
from lakeward.operators.copies import with_lake_copy_counts
from lakeward.operators.joins import force_shuffle_join, sift, skew_join
from lakeward.operators.mapping import is_invalid
from lakeward.operators.ordering import with_row_numbers, with_ordered_window_columns
from lakeward.plans.gaps import DONE
from lakeward.plans.grids import TimeGrid
from lakeward.plans.halving import (
    ROWS_PER_SLICE,
    all_windows,
    slice_bounds,
    windows_by_second,
)
from lakeward.plans.ranges import TimeRange
from lakeward.session import materialize
from lakeward.sources.table import Table, TablePair

PAGES_PER_WRITE = 20_000

PAGE_LOG_SCHEMA = schema_of(
    entity=TEXT,
    page_size=INT,
    slice_start=WALL_TIME,
    slice_end=WALL_TIME,
    page_offset=BIGINT,
    rejected_rows=BIGINT,
    lake_rows=BIGINT,
    keys_digest=BIGINT,
)

_PAGE = ["low", "page_offset"]
_SLICE = ["entity", "slice_start", "slice_end"]
_LOGGED_PAGE = [*_SLICE, "page_size", "page_offset", "keys_digest"]


@dataclass(frozen=True)
class PagedBackfill:
    """Archives one entity's rows for a time range in pages of at most ``page_size`` rows.

    Each hour is bisected until every slice fits in a page or spans two seconds, then paginated by key. An empty
    slice has one empty page. Once written, each page is recorded in ``page_log`` with a digest of its keys. If a
    source change alters a page's keys, the page no longer counts as complete. A slice is recorded in ``copy_log``
    once all of its pages are complete.

    Rows, keys and pages are combined with shuffle joins. Each batch may look small enough to broadcast, but the
    batches add up to the whole table.
    """

    entity: Entity
    source: TablePair
    lake: TablePair
    quarantine: TablePair
    page_log: Table
    copy_log: Table
    window: TimeRange
    page_size: int = ROWS_PER_SLICE
    zone: str = DEFAULT_ZONE

    def run(
        self, pages_per_write: int = PAGES_PER_WRITE, stop_at: Column | None = None
    ) -> int:
        """Copy the pending pages in order and return how many remain.

        The run stops before the first page that matches ``stop_at``. The condition may reference ``page_offset``,
        ``slice_start`` and ``page_no``, the zero-based page index within this run.
        """
        timestamps, rows = self.source.extract_apart(self.entity, self.window)
        keys, pages = self._plan(timestamps)
        stop_page_no = F.min(
            when(lit(False) if stop_at is None else stop_at, col("page_no"))
        )
        pending_count, page_limit = pages.agg(
            count("*"), coalesce(stop_page_no, count("*"))
        ).first()
        pages = pages.filter(col("page_no") < page_limit).withColumn(
            "write_no", integer_divide(col("page_no"), pages_per_write)
        )
        keys = materialize(
            keys.join(force_shuffle_join(pages.select(*_PAGE, "write_no")), _PAGE)
        )
        rows = materialize(
            sift(rows, keys, self.entity.key).join(
                force_shuffle_join(keys), self.entity.key
            ),
            "write_no",
        )
        for write_no in range(-(-page_limit // pages_per_write)):
            self._copy(
                *(df.filter(col("write_no") == write_no) for df in (rows, pages))
            )
        return pending_count - page_limit

    def _plan(self, timestamps: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the source keys with their archive day and page, and the pending pages numbered in order."""
        entity, grid = self.entity, TimeGrid(self.window)
        events = timestamps.select(col("parent_time").alias("time"), lit(1).alias("n"))
        slices_by_second = materialize(
            windows_by_second(events, grid, [], ["n"], col("n") <= self.page_size)
        )

        offset_seconds = seconds_between(
            wall_time_literal(self.window.start), col("parent_time")
        ).alias("second")
        key_times = timestamps.select(
            entity.key,
            offset_seconds,
            col("parent_time").cast("date").alias("archive_day"),
        )
        keys = skew_join(
            key_times, slices_by_second, "second", spread=entity.key, broadcast=False
        )
        keys = materialize(keys.select(entity.key, "archive_day", "low", "n"))
        is_multi_page = col("n") > self.page_size
        page_offset = col("row_no") - col("row_no") % self.page_size
        numbered_keys = with_row_numbers(
            keys.filter(is_multi_page), ["low"], entity.key
        )
        multi_page_keys = materialize(
            numbered_keys.withColumn("page_offset", page_offset).drop("row_no")
        )
        keys = multi_page_keys.unionByName(
            keys.filter(~is_multi_page).withColumn("page_offset", lit(0))
        )

        page_digests = keys.groupBy(*_PAGE, "n").agg(
            bit_xor(xxhash64(entity.key)).alias("keys_digest")
        )
        literal_columns = (
            lit(entity.name).alias("entity"),
            lit(self.page_size).alias("page_size"),
            lit(1).alias("one"),
        )
        pages = all_windows(slices_by_second, grid).join(
            force_shuffle_join(page_digests), "low", "left"
        )
        pages = pages.fillna(0).select("*", *slice_bounds(grid), *literal_columns)
        pending_pages = materialize(
            pages.join(
                force_shuffle_join(self.page_log.read()), _LOGGED_PAGE, "left_anti"
            )
        )
        numbered_pages = with_ordered_window_columns(
            pending_pages, [], _PAGE, sums={"page_no": "one"}
        )
        pages = materialize(numbered_pages.withColumn("page_no", col("page_no") - 1))
        return keys.select(entity.key, "archive_day", *_PAGE), pages

    def _copy(self, rows: DataFrame, pages: DataFrame) -> None:
        """Copy a batch of pages. The page log is written last, so an interrupted batch is retried without duplicates."""
        entity, lake = self.entity, self.lake[self.entity]
        actions = assign_actions(entity, rows, lake, broadcast=False)
        load({entity: actions}, self.lake, self.quarantine, self.zone, broadcast=False)

        completed_slices = pages.filter(
            col("page_offset") + self.page_size >= col("n")
        ).withColumn("outcome", lit(DONE))
        logged_slices = force_shuffle_join(
            sift(self.copy_log.read(), completed_slices, "slice_start")
        )
        log_slices(
            self.copy_log,
            completed_slices.join(logged_slices, [*_SLICE, "outcome"], "left_anti"),
            self.zone,
        )

        rows_by_page = with_lake_copy_counts(
            rows, lake.read(), entity.key, broadcast=False
        ).groupBy(*_PAGE)
        rejected_count = count_if(is_invalid(entity)).alias("rejected_rows")
        counts = rows_by_page.agg(
            rejected_count, F.sum("lake_copies").alias("lake_rows")
        )
        self.page_log.append(
            pages.join(force_shuffle_join(counts), _PAGE, "left")
            .fillna(0)
            .select(self.page_log.columns)
        )
