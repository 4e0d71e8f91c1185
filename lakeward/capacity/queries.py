"""Predefined capacity estimates and models over a directory of exported tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeward.capacity import distributions, models, summaries
from lakeward.entities import CHILD, CHILDREN_FIRST, PARENT
from lakeward.functions.times import wall_time_literal
from lakeward.operators.families import with_child_counts
from lakeward.plans.ranges import TimeRange
from lakeward.session import materialize_for_size_stats
from lakeward.sources.dataset import HISTORY, WORKERS, Dataset

HEAVY_HITTER_THRESHOLD = 0.004
FORECAST_FROM = date(2023, 12, 4)
CHILD_COUNT_TRAINING_CUTOFF = datetime(2023, 11, 10)
LATE_CHANGE_SCORING_WINDOW = TimeRange(datetime(2023, 10, 10), datetime(2023, 11, 1))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and estimate distinct keys per lake table and day. A large gap indicates duplicates from reruns."""
    dataset = Dataset(spark, data_dir)
    sketches = dataset.new_table("key_sketches", summaries.KEY_SKETCH_SCHEMA)
    for entity in CHILDREN_FIRST:
        summaries.sketch_daily_keys(entity, dataset.lake[entity].read(), sketches)
    return summaries.estimate_distinct_keys_per_day(sketches)


def approx_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source child rows that are definitely not archived, using a Bloom filter of the lake's keys."""
    dataset = Dataset(spark, data_dir)
    filter_table = dataset.new_table("key_filter", summaries.KEY_FILTER_SCHEMA)
    summaries.build_bloom_filter(CHILD, dataset.read("lake_results"), filter_table)
    children = dataset.read("src_result").select(
        CHILD.key, CHILD.family_key, "create_time"
    )
    return summaries.find_definitely_missing_rows(CHILD, children, filter_table)


def approx_heavy_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed parent keys with enough children to overload a slice or batch."""
    heavy_hitters = distributions.find_heavy_hitters(
        Dataset(spark, data_dir).read("src_result"),
        CHILD.family_key,
        HEAVY_HITTER_THRESHOLD,
    )
    return heavy_hitters.withColumnRenamed("rows", "approx_children")


def approx_balanced_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time boundaries that distribute historical rows roughly evenly across workers."""
    dataset = Dataset(spark, data_dir)
    return distributions.compute_balanced_boundaries(
        dataset.read("src_workflow"), dataset.read("src_result"), HISTORY, WORKERS
    )


def settle_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of the delay from parent creation to last update, to check the archive age is sufficient."""
    dataset = Dataset(spark, data_dir)
    return distributions.compute_settle_time_quantiles(
        dataset.read("src_workflow"), dataset.read("src_result"), (500, 900, 990, 999)
    )


def capture_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily quantiles of CDC lag behind the source."""
    return distributions.compute_capture_lag_quantiles(
        Dataset(spark, data_dir).read("workflow_changes"), (500, 950, 990)
    )


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one week of predicted and actual daily row counts per entity."""
    dataset = Dataset(spark, data_dir)
    return models.forecast_volume(
        dataset.read("src_workflow"), dataset.read("src_result"), FORECAST_FROM
    )


def child_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier parents and return predicted and actual child counts for recent ones."""
    dataset = Dataset(spark, data_dir)
    parents = dataset.read("src_workflow").select(
        PARENT.key, "create_time", "workflow_type", "bag_nums"
    )
    parents_with_counts = materialize_for_size_stats(
        with_child_counts(parents, dataset.read("src_result"))
    )
    is_training = col("create_time") < wall_time_literal(CHILD_COUNT_TRAINING_CUTOFF)

    model = dataset.new_table("child_count_model", models.CHILD_COUNT_MODEL_SCHEMA)
    models.fit_child_counts(parents_with_counts.filter(is_training), model)
    predictions = models.predict_child_counts(
        parents_with_counts.filter(~is_training), model
    )
    return predictions.select(
        PARENT.key, "predicted_children", col("children").alias("actual_children")
    )


def late_change_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier parents and score later ones for post-archive update risk, alongside the actual outcome."""
    dataset = Dataset(spark, data_dir)
    parents = dataset.read("src_workflow").withColumn(
        "changed_late", models.changed_late()
    )

    model = dataset.new_table("late_change_model", models.LATE_CHANGE_MODEL_SCHEMA)
    models.fit_late_changes(
        parents.filter(
            col("create_time") < wall_time_literal(LATE_CHANGE_SCORING_WINDOW.start)
        ),
        model,
    )
    scored = models.predict_late_changes(
        parents.filter(LATE_CHANGE_SCORING_WINDOW.holds()), model
    )
    return scored.select(PARENT.key, "risk", "changed_late")
