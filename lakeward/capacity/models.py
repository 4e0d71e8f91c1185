"""Lightweight models fitted by aggregation and stored as tables, so training takes one pass at any scale."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    create_map,
    exp,
    explode,
    expm1,
    floor,
    greatest,
    ifnull,
    lit,
    log,
    log1p,
    log2,
    to_json,
    try_divide,
    when,
)

from lakeward.entities import BIGINT, CHILD, DOUBLE, PARENT, TEXT, schema_of
from lakeward.functions.times import DAY, to_micros, to_wall_micros, wall_time_literal
from lakeward.operators.joins import skew_join
from lakeward.plans.grids import TimeGrid, count_rows_per_slice
from lakeward.plans.ranges import ARCHIVE_AGE_DAYS, TimeRange, midnight
from lakeward.session import materialize
from lakeward.sources.table import Table

# Smoothing pseudo-counts: rare levels shrink towards the global mean as if they had this many extra average parents.
CHILD_COUNT_PRIOR = 2
LATE_CHANGE_PRIOR = 10

LATE_CHANGE_FEATURES = (
    "workflow_type",
    "priority",
    "device",
    "data_source",
    "category",
    "bag_nums",
)

# Feature values are JSON-encoded so that null is its own category. A null ``level`` marks the fallback row.
CHILD_COUNT_MODEL_SCHEMA = schema_of(
    model=TEXT, level=TEXT, per_bag=DOUBLE, without_bags=DOUBLE
)
LATE_CHANGE_MODEL_SCHEMA = schema_of(
    model=TEXT, feature=TEXT, level=TEXT, parents=BIGINT, log_odds=DOUBLE
)


def forecast_volume(
    parents: DataFrame,
    children: DataFrame,
    start_date: date,
    horizon_days: int = 7,
    training_weeks: int = 12,
) -> DataFrame:
    """Forecast each entity's daily row count from ``start_date``, alongside the actual count.

    Fits ``ln(1 + rows)`` over the preceding weeks by least squares, with one intercept per weekday and a
    shared slope. The slope is the pooled within-weekday slope, so no solver is needed.
    """
    start = midnight(start_date)
    grid = TimeGrid(
        TimeRange(start - 7 * training_weeks * DAY, start + horizon_days * DAY), DAY
    )
    daily_counts = (
        count_rows_per_slice(parents, children, grid)
        .withColumnsRenamed({"parents": PARENT.name, "children": CHILD.name})
        .unpivot(
            ["slice_no", "slice_start"],
            [PARENT.name, CHILD.name],
            "entity",
            "actual_rows",
        )
    )

    is_training = col("slice_start") < wall_time_literal(start)
    day_index = col("slice_no")
    log_volume = log1p("actual_rows")
    entity_window = Window.partitionBy("entity")
    weekday_window = Window.partitionBy("entity", day_index % 7)

    def training_mean(value: Column, window: WindowSpec) -> Column:
        return avg(when(is_training, value)).over(window)

    centred = daily_counts.withColumns(
        {
            "x": day_index - training_mean(day_index, weekday_window),
            "level": training_mean(log_volume, weekday_window),
        }
    )
    x, level = col("x"), col("level")
    slope = try_divide(
        training_mean(x * (log_volume - level), entity_window),
        training_mean(x * x, entity_window),
    )
    predictions = centred.withColumn(
        "predicted_rows", expm1(level + ifnull(slope, lit(0)) * x)
    )
    return predictions.filter(~is_training).select(
        "entity",
        col("slice_start").cast("date").alias("day"),
        "predicted_rows",
        "actual_rows",
    )


def fit_child_counts(training_df: DataFrame, model: Table) -> None:
    """Fit children per input recording for each workflow type, from parents with a ``children`` count.

    Parents with no recordings use the type's mean child count instead.
    """
    has_bags = col("bag_nums") > 0
    measures = {
        "bags": when(has_bags, col("bag_nums")).otherwise(0),
        "bagged_children": when(has_bags, col("children")).otherwise(0),
        "parents": lit(1),
        "children": col("children"),
    }
    encoded = training_df.withColumns(
        {"level": _feature_level("workflow_type"), **measures}
    )
    totals = materialize(
        encoded.rollup("level").agg(*(F.sum(name).alias(name) for name in measures))
    )
    global_totals = totals.filter("level IS NULL").first()
    if global_totals is None:
        return

    def smoothed_ratio(numerator: str, denominator: str) -> Column:
        prior = global_totals[numerator] / max(global_totals[denominator], 1)
        return (col(numerator) + CHILD_COUNT_PRIOR * prior) / (
            col(denominator) + CHILD_COUNT_PRIOR
        )

    rates = totals.select(
        lit("child_count").alias("model"),
        "level",
        smoothed_ratio("bagged_children", "bags").alias("per_bag"),
        smoothed_ratio("children", "parents").alias("without_bags"),
    )
    model.replace(rates, on=["model"])


def predict_child_counts(parents: DataFrame, model: Table) -> DataFrame:
    """Add ``predicted_children``. Unseen workflow types use the global rates; an untrained model predicts 0."""
    rates = model.read().select("level", "per_bag", "without_bags")
    global_rates = rates.filter("level IS NULL").first()
    fallback = {
        name: global_rates[name] if global_rates else 0.0
        for name in ("per_bag", "without_bags")
    }
    joined = skew_join(
        parents.withColumn("level", _feature_level("workflow_type")),
        rates,
        "level",
        "left",
        spread=PARENT.key,
    )
    prediction = when(col("bag_nums") > 0, col("bag_nums") * col("per_bag")).otherwise(
        col("without_bags")
    )
    return joined.fillna(fallback).select(
        *parents.columns, prediction.alias("predicted_children")
    )


def changed_late(age_days: int = ARCHIVE_AGE_DAYS) -> Column:
    """Return a predicate for rows updated more than ``age_days`` after creation, i.e. after being archived."""
    age_micros = to_wall_micros(col("update_time")) - to_wall_micros(col("create_time"))
    return ifnull(age_micros > to_micros(age_days * DAY), lit(False))


def fit_late_changes(
    parents: DataFrame, model: Table, features: Sequence[str] = LATE_CHANGE_FEATURES
) -> None:
    """Fit a naive Bayes model of ``changed_late``, with one log-odds coefficient per feature level.

    Each feature's coefficients are scaled by the fraction of its variance not explained by chance
    (James-Stein shrinkage), so uninformative features add no noise.
    """
    levels = explode(
        create_map(
            *(part for name in features for part in (lit(name), _feature_level(name)))
        )
    )
    counts = materialize(
        parents.select(levels.alias("feature", "level"), "changed_late")
        .groupBy("feature", "level")
        .agg(count("*").alias("parents"), count_if("changed_late").alias("late"))
    )
    total_count, late_count = (
        counts.filter(col("feature") == features[0])
        .agg(F.sum("parents"), F.sum("late"))
        .first()
    )
    base_rate = ((late_count or 0) + 0.5) / ((total_count or 0) + 1)

    chi_squared = (col("late") - base_rate * col("parents")) ** 2 / (
        col("parents") * base_rate * (1 - base_rate)
    )
    shrinkage_factor = greatest(
        lit(0.0), 1 - try_divide(count("*"), F.sum(chi_squared))
    )
    weights = counts.groupBy("feature").agg(shrinkage_factor.alias("weight"))
    rate = (col("late") + LATE_CHANGE_PRIOR * base_rate) / (
        col("parents") + LATE_CHANGE_PRIOR
    )
    coefficients = counts.join(broadcast(weights), "feature").select(
        "feature",
        "level",
        "parents",
        (col("weight") * (_logit(rate) - _logit(lit(base_rate)))).alias("log_odds"),
    )
    intercept = model.spark.range(0, 1, 1, 1).select(
        _logit(lit(base_rate)).alias("log_odds")
    )
    fitted = coefficients.unionByName(intercept, allowMissingColumns=True).withColumn(
        "model", lit("late_change")
    )
    model.replace(fitted, on=["model"])


def predict_late_changes(
    parents: DataFrame, model: Table, features: Sequence[str] = LATE_CHANGE_FEATURES
) -> DataFrame:
    """Add ``risk``, the estimated probability of a late update. Unseen feature levels don't affect the score."""
    model_df = model.read()
    scored = parents.withColumn(
        "_score", lit(model_df.filter("level IS NULL").first().log_odds)
    )
    for name in features:
        coefficients = model_df.filter(col("feature") == name).select(
            "level", "log_odds"
        )
        joined = skew_join(
            scored.withColumn("level", _feature_level(name)),
            coefficients,
            "level",
            "left",
            spread=PARENT.key,
        )
        updated_score = col("_score") + ifnull("log_odds", lit(0))
        scored = joined.withColumn("_score", updated_score).drop("level", "log_odds")
    return scored.select(
        *parents.columns, (1 / (1 + exp(-col("_score")))).alias("risk")
    )


def _feature_level(feature: str) -> Column:
    """Encode a feature value as JSON. Recording counts are bucketed on a log2 scale."""
    value = (
        floor(log2(greatest(col(feature), lit(0)) + 1.0))
        if feature == "bag_nums"
        else col(feature)
    )
    return to_json(array(value))


def _logit(probability: Column) -> Column:
    return log(probability / (1 - probability))
