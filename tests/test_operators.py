"""Test that skew-tolerant operators match their standard equivalents and distribute hot keys across partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lag,
    lead,
    spark_partition_id,
    when,
)

from lakeward.operators import joins
from lakeward.operators.components import connected_components
from lakeward.operators.copies import deduplicate_by_key
from lakeward.operators.joins import filter_by_keys, bloom_prefilter, skew_join
from lakeward.operators.ordering import with_row_numbers, with_ordered_window_columns
from lakeward.session import materialize
from tests.comparison import to_multiset
from tests.helpers import get_query_plan, settings, values

NO_PARTITION_COALESCING = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and a third have a null key."""
    key = when(col("id") % 3 == 0, "hot").when(
        col("id") % 3 == 1, (col("id") % 500).cast("string")
    )
    return spark.range(30_000, numPartitions=24).select(
        "id", key.alias("key"), expr("nullif(id % 7, 0) AS v")
    )


def get_max_partition_fraction(df) -> float:
    sizes = df.rdd.mapPartitions(
        lambda partition: [sum(1 for _ in partition)]
    ).collect()
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("spread", ["id", None])
def test_salted_join_matches_standard_join(spark, no_broadcast, skewed, how, spread):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("7", 3), (None, 4), ("absent", 5)],
        "key string, n int",
    )
    joined_df = skew_join(skewed, lookup_df, "key", how, spread)
    assert "_salt" in get_query_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(skewed.join(lookup_df, "key", how))


@pytest.mark.parametrize("spread", ["id", None])
def test_salted_join_distributes_hot_and_null_keys(spark, no_broadcast, skewed, spread):
    lookup_df = spark.createDataFrame([("hot", 1)], "key string, n int")
    with settings(spark, NO_PARTITION_COALESCING):
        assert get_max_partition_fraction(skewed.join(lookup_df, "key", "left")) > 0.33
        assert (
            get_max_partition_fraction(
                skew_join(skewed, lookup_df, "key", "left", spread)
            )
            < 0.17
        )


def test_small_lookup_is_broadcast_without_salt(spark, skewed):
    plan = get_query_plan(
        skew_join(
            skewed, spark.range(9).select(col("id").cast("string").alias("key")), "key"
        )
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.parametrize("padding", [0, 500])
def test_filter_by_keys_accepts_list_of_any_length_or_dataframe(spark, padding):
    df = spark.createDataFrame(
        list(enumerate(["o'1", "a", "a ", "A", None, "回放"])), "id int, key string"
    )
    keys = ["o'1", "a", "a", None, "回放", *map(str, range(padding))]
    keys_df = spark.createDataFrame([(key,) for key in keys], "anything string")
    assert (
        values(filter_by_keys(df, "key", keys), "id")
        == values(filter_by_keys(df, "key", keys_df), "id")
        == [0, 1, 5]
    )
    assert filter_by_keys(df, "key", []).isEmpty()
    assert "PushedFilters: [In(key" in get_query_plan(
        filter_by_keys(materialize(df), "key", keys)
    )


def test_bloom_prefilter_keeps_matches_with_few_false_positives_and_no_shuffle(
    spark, no_broadcast, monkeypatch
):
    df = spark.range(100_000).select("id", col("id").cast("string").alias("key"))
    keys_df = df.filter("id < 10000").select("key")
    filtered_df = bloom_prefilter(df, "key", keys_df)
    assert (
        filtered_df.filter("id < 10000").count() == 10_000
        and filtered_df.count() < 10_900
    )
    assert "hashpartitioning" not in get_query_plan(filtered_df)

    monkeypatch.setattr(joins, "MAX_FILTERED_KEYS", 9_999)
    assert bloom_prefilter(df, "key", keys_df) is df
    assert filter_by_keys(df, "key", keys_df).count() == 10_000


def test_ordered_window_columns_match_standard_window_functions(skewed):
    df = skewed.withColumn("n", col("id") % 5)
    actual_df = with_ordered_window_columns(
        df,
        ["key"],
        ["id"],
        sums={"total": "n"},
        previous={"last": "v"},
        following={"next": "v"},
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_df = df.select(
        "*", F.sum("n").over(window), lag("v").over(window), lead("v").over(window)
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)


@pytest.mark.parametrize("group", [[], ["key"]])
def test_row_numbering_splits_large_groups_across_partitions(spark, skewed, group):
    with settings(spark, NO_PARTITION_COALESCING):
        assert get_max_partition_fraction(with_row_numbers(skewed, group, "id")) < 0.17


def test_row_numbering_sorts_strings_by_code_point(spark):
    prefixes = ["", "a", "Z", "é", "\uffee", "\U0001f600", '"', "\\"]
    keys = [f"{prefix}{i}" for prefix in prefixes for i in range(30)]
    numbered_df = with_row_numbers(
        spark.createDataFrame([(key,) for key in keys], "key string"), [], "key"
    )
    assert values(numbered_df, "row_no", "key") == list(enumerate(sorted(keys)))


def test_deduplicate_by_key_keeps_one_intact_row(spark):
    duplicates = [
        ("k", "z", "z", None),
        ("k", None, "z", 5),
        ("k", "a", None, 5),
        ("k", "", "y", 5),
    ]
    df = spark.createDataFrame(
        duplicates, "id string, x string, y string, update_time int"
    )
    assert values(deduplicate_by_key(df, "id"), *df.columns) == [("k", "a", None, 5)]


def test_connected_components_match_brute_force(spark):
    rng = random.Random(1)
    chain_edges = [(f"c{i}", f"c{i + 1}") for i in range(300)]
    star_edges = [("hub", f"s{i}") for i in range(200)]
    random_edges = [
        (f"r{rng.randrange(150)}", f"r{rng.randrange(150)}") for _ in range(90)
    ]
    edges = (
        chain_edges
        + star_edges
        + random_edges
        + [("x", "y"), ("y", "x"), ("", " "), ("alone", "alone")]
    )

    expected = []
    for edge in edges:
        overlapping = [nodes for nodes in expected if nodes & set(edge)]
        expected = [nodes for nodes in expected if nodes not in overlapping] + [
            frozenset(edge).union(*overlapping)
        ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    )
    actual = components_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(map(sorted, expected))


@pytest.mark.parametrize("row_count", [0, 2000, 10**9])
def test_row_numbers_are_independent_of_row_count_hint(spark, row_count):
    numbered_df = with_row_numbers(spark.range(2000), [], "id", row_count)
    assert values(numbered_df, "id", "row_no") == [(i, i) for i in range(2000)]


def test_partition_assignment_is_deterministic(spark, no_broadcast, skewed):
    lookup_df = spark.createDataFrame([("hot", 1)], "key string, n int")
    for job in (
        lambda: with_row_numbers(skewed, ["key"], "id"),
        lambda: skew_join(skewed, lookup_df, "key", "left", "id"),
    ):
        with settings(spark, NO_PARTITION_COALESCING):
            assignments = {
                frozenset(job().withColumn("task", spark_partition_id()).collect())
                for _ in range(3)
            }
        assert len(assignments) == 1
