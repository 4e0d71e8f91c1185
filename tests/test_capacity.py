"""Test approximate queries against exact results and evaluate models on holdout data."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, md5

from lakeward.capacity import models, queries, summaries
from lakeward.capacity.distributions import quantiles
from lakeward.entities import CHILD
from lakeward.expected import (
    DISTINCT_CHANGES,
    FAMILY_ROWS,
    LAKE_ROWS,
    at_shanghai_time_zone,
    within,
)
from lakeward.functions.times import DAY, to_micros
from tests.comparison import to_multiset, run_duckdb
from tests.helpers import between, parent, values


def run_exact_query(folder, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_duckdb(folder, sql).to_pylist()]


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def assert_is_quantile(
    value: int, population: list[int], probability: float, tolerance: float
) -> None:
    assert value in population
    assert (
        sum(other < value for other in population) / len(population)
        <= probability + tolerance
    )
    assert (
        sum(other <= value for other in population) / len(population)
        >= probability - tolerance
    )


def assert_quantiles(
    quantiles_df, populations: dict, permilles: tuple[int, ...], tolerance: float
) -> None:
    rows = sorted(quantiles_df.collect())
    assert [row[:2] for row in rows] == [
        (group, permille) for group in sorted(populations) for permille in permilles
    ]
    for group, permille, size, value in rows:
        assert size == len(populations[group])
        assert_is_quantile(value, populations[group], permille / 1000, tolerance)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_approx_distinct_keys_per_day_within_tolerance(spark, folder):
    day_expr = f"{at_shanghai_time_zone('create_time')}::DATE"
    sql = f"SELECT entity, {day_expr}, count(*), count(DISTINCT row_key) FROM {LAKE_ROWS} GROUP BY ALL"
    expected = sorted(run_exact_query(folder, sql))
    actual = sorted(queries.approx_distinct_keys(spark, folder).collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert all(
        abs(row[3] - exact[3]) <= max(3, 0.05 * exact[3])
        for row, exact in zip(actual, expected)
    )


def test_persisted_sketches_estimate_distinct_keys_for_date_range(spark, make_dataset):
    """The same 20,000 keys are archived on each of three days."""
    lake_df = spark.range(60_000).selectExpr(
        "string(id div 3) AS id", "timestamp_seconds(id % 3 * 86400) AS create_time"
    )
    sketches = make_dataset().new_table("sketches", summaries.KEY_SKETCH_SCHEMA)
    for _ in range(2):
        summaries.sketch_daily_keys(CHILD, lake_df, sketches)
    (estimate,) = summaries.estimate_distinct_keys_in_range(
        sketches, between("1970-01-01", "1970-01-03")
    ).collect()
    assert (estimate.lake_rows, estimate.approx_keys) == (
        40_000,
        pytest.approx(20_000, rel=0.03),
    )


def test_approx_missing_keys_within_tolerance(spark, folder):
    sql = "SELECT id, workflow_id_id, create_time FROM src_result ANTI JOIN lake_results USING (id)"
    expected = to_multiset(run_duckdb(folder, sql))
    actual = to_multiset(queries.approx_missing_keys(spark, folder))
    assert actual <= expected
    assert len(expected) - len(actual) <= 0.02 * len(expected) + 5


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, make_dataset):
    df = spark.range(200_000).select(
        col("id").alias("number"), md5(col("id").cast("string")).alias("id")
    )
    dataset = make_dataset()
    bloom_filter = dataset.new_table("filter", summaries.KEY_FILTER_SCHEMA)
    summaries.build_bloom_filter(CHILD, df.where("number < 100000"), bloom_filter)

    reloaded_filter = dataset.new_table("filter", summaries.KEY_FILTER_SCHEMA)
    missing_count, min_number = (
        summaries.find_definitely_missing_rows(CHILD, df, reloaded_filter)
        .selectExpr("count(*)", "min(number)")
        .first()
    )
    assert min_number >= 100_000 and missing_count > 99_000
    assert (
        reloaded_filter.read().count() * len(summaries.WORD_COLUMNS) * 8 < 2 * 100_000
    )


def test_approx_heavy_parents_match_exact_counts(spark, folder):
    sql = "SELECT workflow_id_id, count(*) FROM src_result WHERE workflow_id_id NOTNULL GROUP BY 1"
    counts = dict(run_exact_query(folder, sql))
    heavy_hitters = {
        key: count
        for key, count in counts.items()
        if count >= queries.HEAVY_HITTER_THRESHOLD * sum(counts.values())
    }
    assert dict(queries.approx_heavy_parents(spark, folder).collect()) == heavy_hitters


def test_balanced_slice_boundaries_match_quantiles(spark, folder):
    sql = (
        f"SELECT epoch_us(parent_time) FROM {FAMILY_ROWS} WHERE {within('parent_time')}"
    )
    timestamps = [timestamp for (timestamp,) in run_exact_query(folder, sql)]
    boundaries = values(
        queries.approx_balanced_slices(spark, folder),
        "cut_no",
        "cut_time",
        "total_rows",
    )
    assert [(i, total) for i, _, total in boundaries] == [
        (i, len(timestamps)) for i in range(1, 7) if timestamps
    ]
    for i, timestamp, _ in boundaries:
        assert_is_quantile(to_micros(timestamp), timestamps, i / 7, 0.002)


def test_settle_time_quantiles_within_tolerance(spark, folder):
    sql = f"SELECT entity, epoch_us(update_time) - epoch_us(parent_time) AS t FROM {FAMILY_ROWS} WHERE t NOTNULL"
    delays = group_by_key(run_exact_query(folder, sql))
    assert_quantiles(
        queries.settle_time_quantiles(spark, folder),
        delays,
        (500, 900, 990, 999),
        0.0005,
    )


def test_capture_lag_quantiles_within_tolerance(spark, folder):
    sql = f"""
        SELECT {at_shanghai_time_zone("committed_at")}::DATE, epoch_us(captured_at) - epoch_us(committed_at)
        FROM {DISTINCT_CHANGES} WHERE captured_at NOTNULL
    """
    assert_quantiles(
        queries.capture_lag_quantiles(spark, folder),
        group_by_key(run_exact_query(folder, sql)),
        (500, 950, 990),
        0.005,
    )


def test_quantiles_stay_accurate_when_input_far_exceeds_sketch_size(spark):
    """The values are too large to be represented exactly as doubles."""
    size, offset = 3_000_000, 2**60 + 1
    df = spark.range(size, numPartitions=80).select(
        (col("id") * 7919 % size * 2 + offset).alias("value")
    )
    for permille, row_count, value in quantiles(
        df, [], {1: 0.001, 500: 0.5, 999: 0.999}
    ).collect():
        assert row_count == size and (value - offset) % 2 == 0
        assert (value - offset) / 2 / size == pytest.approx(permille / 1000, abs=0.0005)


def test_forecast_matches_numpy_least_squares(spark, folder):
    sql = f"SELECT entity, parent_time::DATE, count(*) FROM {FAMILY_ROWS} GROUP BY ALL"
    counts = {
        (entity, day): row_count
        for entity, day, row_count in run_exact_query(folder, sql)
    }
    days = [date(2023, 9, 11) + offset * DAY for offset in range(91)]
    design_matrix = np.array(
        [[offset, *np.eye(7)[day.weekday()]] for offset, day in enumerate(days)]
    )
    expected = []
    for entity in ("child", "parent"):
        actual = [counts.get((entity, day), 0) for day in days]
        predicted = np.expm1(
            design_matrix
            @ np.linalg.lstsq(design_matrix[:84], np.log1p(actual[:84]))[0]
        )
        expected += [
            (
                entity,
                days[i],
                pytest.approx(predicted[i], rel=1e-9, abs=1e-9),
                actual[i],
            )
            for i in range(84, 91)
        ]
    assert (
        values(
            queries.volume_forecast(spark, folder),
            "entity",
            "day",
            "predicted_rows",
            "actual_rows",
        )
        == expected
    )


def test_models_return_valid_predictions_for_every_parent(spark, folder):
    counts_df = queries.child_count_model(spark, folder)
    risks_df = queries.late_change_model(spark, folder)
    counts_sql = f"""
        SELECT workflow_id, count(*) - 1 FROM {FAMILY_ROWS} WHERE parent_time >= TIMESTAMP '2023-11-10' GROUP BY 1
    """
    labels_sql = f"""
        SELECT workflow_id, coalesce(update_time > create_time + INTERVAL 30 DAY, false)
        FROM src_workflow WHERE {within("create_time", "2023-10-10", "2023-11-01")}
    """
    valid_counts_df = counts_df.where(
        "predicted_children >= 0 AND NOT isnan(predicted_children)"
    ).drop("predicted_children")
    assert to_multiset(valid_counts_df) == to_multiset(run_duckdb(folder, counts_sql))
    assert to_multiset(
        risks_df.where("risk BETWEEN 0 AND 1").drop("risk")
    ) == to_multiset(run_duckdb(folder, labels_sql))


def test_child_count_model_is_comparable_to_per_type_baseline(spark, given_tables):
    folder = str(given_tables / "sf0.1")
    sql = """
        WITH sized AS (
            SELECT *, (SELECT count(*) FROM src_result WHERE workflow_id_id = workflow_id) AS n,
                   create_time < TIMESTAMP '2023-11-10' AS known
            FROM src_workflow WHERE bag_nums > 0
        )
        SELECT workflow_id, bag_nums * sum(n) FILTER (known) OVER w / sum(bag_nums) FILTER (known) OVER w AS baseline
        FROM sized WINDOW w AS (PARTITION BY workflow_type)
    """
    holdout_pdf = (
        queries.child_count_model(spark, folder)
        .toPandas()
        .merge(run_duckdb(folder, sql).to_pandas())
    )
    mse = (
        holdout_pdf[["predicted_children", "baseline"]]
        .sub(holdout_pdf.actual_children, axis=0)
        .pow(2)
        .mean()
    )
    assert len(holdout_pdf) > 1000 and mse.predicted_children <= 1.02 * mse.baseline


def test_late_change_model_outperforms_per_type_baseline(spark, given_tables):
    folder = str(given_tables / "sf0.1")
    sql = """
        SELECT workflow_id, avg(coalesce(update_time > create_time + INTERVAL 30 DAY, false)::INT)
               FILTER (create_time < TIMESTAMP '2023-10-10') OVER (PARTITION BY workflow_type) AS baseline
        FROM src_workflow
    """
    holdout_pdf = (
        queries.late_change_model(spark, folder)
        .toPandas()
        .merge(run_duckdb(folder, sql).to_pandas())
    )
    labels = holdout_pdf.changed_late
    assert compute_roc_auc(holdout_pdf.risk, labels) > compute_roc_auc(
        holdout_pdf.baseline, labels
    )


def test_persisted_model_reloads_and_handles_unseen_types(make_dataset):
    workflow_types = ("a", None, "new")
    dataset = make_dataset(
        src_workflow=[
            parent(str(name), workflow_type=name, bag_nums=1000)
            for name in workflow_types
        ]
    )
    parents_df = dataset.read("src_workflow")
    train_df = parents_df.where("workflow_id <> 'new'").withColumn(
        "children", expr("if(workflow_type = 'a', 3000, 1000)")
    )
    models.fit_child_counts(
        train_df, dataset.new_table("model", models.CHILD_COUNT_MODEL_SCHEMA)
    )

    predictions_df = models.predict_child_counts(
        parents_df, dataset.new_table("model", models.CHILD_COUNT_MODEL_SCHEMA)
    )
    assert dict(
        values(predictions_df, "workflow_type", "predicted_children")
    ) == pytest.approx({"a": 3000, None: 1000, "new": 2000}, rel=0.01)
