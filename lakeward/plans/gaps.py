"""Find time ranges that have no successful copy recorded in the copy log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    stack,
)

from lakeward.entities import CHILDREN_FIRST
from lakeward.functions.times import (
    HOUR,
    floor_micros,
    from_wall_micros,
    to_micros,
    to_wall_micros,
)
from lakeward.operators.families import get_entity_weights
from lakeward.operators.joins import skew_join
from lakeward.operators.ordering import with_ordered_window_columns
from lakeward.plans.ranges import TimeRange
from lakeward.session import materialize, materialize_for_size_stats

DONE, WRITE_ERROR = "done", "write_error"

_GAP_COLUMNS = ["entity", "gap_start", "gap_end"]


def find_gaps(copy_log: DataFrame, time_range: TimeRange) -> DataFrame:
    """Return ``entity``, ``gap_start`` and ``gap_end`` for each maximal interval not covered by a completed slice.

    Uses a sweep line: each slice contributes +1 at its start and -1 at its end, and gaps are the intervals
    where the running sum is zero.
    """
    entities = [entity.name for entity in CHILDREN_FIRST]
    range_start, range_end = (
        lit(to_micros(bound)).cast("bigint")
        for bound in (time_range.start, time_range.end)
    )
    start = greatest(to_wall_micros(col("slice_start")), range_start)
    end = least(to_wall_micros(col("slice_end")), range_end)

    completed_df = copy_log.filter(
        (col("outcome") == DONE) & col("entity").isin(entities) & (start < end)
    )
    events = completed_df.select(
        "entity", stack(lit(2), start, lit(1), end, lit(-1)).alias("at", "step")
    )
    initial_events = copy_log.sparkSession.range(1).select(
        explode(lit(entities)), range_start, lit(0)
    )
    deltas = materialize_for_size_stats(
        events.union(initial_events)
        .groupBy("entity", "at")
        .agg(F.sum("step").alias("step"))
    )

    coverage_df = with_ordered_window_columns(
        deltas, ["entity"], ["at"], sums={"cover": "step"}, following={"until": "at"}
    )
    gaps = coverage_df.filter((col("cover") == 0) & (col("at") < range_end)).select(
        "entity",
        from_wall_micros(col("at")).alias("gap_start"),
        from_wall_micros(coalesce("until", range_end)).alias("gap_end"),
    )
    return materialize(gaps)


def join_to_gaps(
    df: DataFrame, time_col: str, gaps: DataFrame, salt_col: str | None = None
) -> DataFrame:
    """Return the rows whose wall time in ``time_col`` falls in a gap for their ``entity``, with that gap's bounds.

    Each gap is exploded into the hourly buckets it overlaps, which turns the range join into an equi-join.
    """
    first_hour = floor_micros(to_wall_micros(col("gap_start")), HOUR)
    hours = sequence(
        first_hour, to_wall_micros(col("gap_end")) - 1, lit(to_micros(HOUR))
    )
    bucketed_df = df.withColumn(
        "_hour", floor_micros(to_wall_micros(col(time_col)), HOUR)
    )
    candidates_df = skew_join(
        bucketed_df,
        gaps.withColumn("_hour", explode(hours)),
        ["entity", "_hour"],
        spread=salt_col,
    )
    return candidates_df.filter(
        (col(time_col) >= col("gap_start")) & (col(time_col) < col("gap_end"))
    ).drop("_hour")


def build_gap_report(
    parents: DataFrame, children: DataFrame, copy_log: DataFrame, time_range: TimeRange
) -> DataFrame:
    """Return each gap with counts of its pending source rows and the failed attempts whose slice starts in it."""
    gaps = find_gaps(copy_log, time_range)
    source_counts = get_entity_weights(parents.filter(time_range.holds()), children)
    failures = copy_log.filter(~col("outcome").eqNullSafe(DONE)).select(
        "entity", col("slice_start").alias("time"), lit(1).alias("failures")
    )
    totals = (
        join_to_gaps(
            source_counts.unionByName(failures, allowMissingColumns=True), "time", gaps
        )
        .groupBy(*_GAP_COLUMNS)
        .agg(
            F.sum("rows").alias("waiting_rows"),
            F.sum("failures").alias("failed_attempts"),
        )
    )
    return gaps.join(totals, _GAP_COLUMNS, "left").fillna(0)
