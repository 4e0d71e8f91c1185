"""Split a time range into fixed-duration slices and count the rows in each."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit

from lakeward.entities import PARENT
from lakeward.functions.times import (
    HOUR,
    MICROSECOND,
    from_wall_micros,
    to_micros,
    to_wall_micros,
)
from lakeward.functions.values import integer_divide
from lakeward.operators.families import prefilter_children, with_child_counts
from lakeward.plans.ranges import TimeRange


@dataclass(frozen=True)
class TimeGrid:
    """Consecutive half-open slices of a time range. The last slice is truncated at the end of the range."""

    window: TimeRange
    step: timedelta = HOUR

    def __post_init__(self) -> None:
        if self.step <= timedelta(0):
            raise ValueError("a grid's step must be positive")

    @classmethod
    def equal(cls, window: TimeRange, num_slices: int) -> TimeGrid:
        """Split the range into ``num_slices`` equal slices, rounding the step up to a whole microsecond."""
        return cls(window, -(-to_micros(window.duration) // num_slices) * MICROSECOND)

    def __len__(self) -> int:
        return -(-self.window.duration // self.step)

    def __iter__(self) -> Iterator[TimeRange]:
        starts = (self.window.start + index * self.step for index in range(len(self)))
        return (
            TimeRange(start, min(start + self.step, self.window.end))
            for start in starts
        )

    def slices(self, spark: SparkSession) -> DataFrame:
        """Return one row per slice with ``slice_no``, ``slice_start`` and ``slice_end``."""
        start = col("id") * to_micros(self.step) + to_micros(self.window.start)
        end = least(start + to_micros(self.step), lit(to_micros(self.window.end)))
        return spark.range(len(self)).select(
            col("id").alias("slice_no"),
            from_wall_micros(start).alias("slice_start"),
            from_wall_micros(end).alias("slice_end"),
        )

    def slice_no(self, column: str) -> Column:
        """Compute the slice index of a wall-clock timestamp within the range. Using arithmetic avoids a range join."""
        return integer_divide(
            to_wall_micros(col(column)) - to_micros(self.window.start),
            to_micros(self.step),
        ).alias("slice_no")


def count_rows_per_slice(
    parents: DataFrame, children: DataFrame, grid: TimeGrid
) -> DataFrame:
    """Count ``parents`` and their ``children`` for every slice, with ``max_children`` for any single parent."""
    parents_in_range = parents.filter(grid.window.holds()).select(
        PARENT.key, grid.slice_no("create_time")
    )
    slice_counts = (
        with_child_counts(
            parents_in_range, prefilter_children(children, parents_in_range)
        )
        .groupBy("slice_no")
        .agg(
            count("*").alias("parents"),
            F.sum("children").alias("children"),
            F.max("children").alias("max_children"),
        )
    )
    return (
        grid.slices(parents.sparkSession)
        .join(slice_counts, "slice_no", "left")
        .fillna(0)
    )


def hourly_and_daily_counts(
    parents: DataFrame, children: DataFrame, window: TimeRange
) -> DataFrame:
    """Return hourly parent and child counts, with the daily totals on each row."""
    day_window = Window.partitionBy("day")
    hourly_counts = count_rows_per_slice(
        parents, children, TimeGrid(window)
    ).withColumn("day", col("slice_start").cast("date"))
    return hourly_counts.select(
        col("slice_start").alias("hour_start"),
        "day",
        "parents",
        "children",
        F.sum("parents").over(day_window).alias("day_parents"),
        F.sum("children").over(day_window).alias("day_children"),
    )
