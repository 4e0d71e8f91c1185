"""Test edge cases in value conversions."""

from __future__ import annotations

import bisect
import math

import pytest
from pyspark.sql.functions import col, lit

from lakeward.entities import TEXT
from lakeward.functions import times
from lakeward.functions.values import (
    array_literal,
    search_sorted,
    fingerprint,
    as_non_nullable,
    overflows_int,
    round_to_int,
)
from tests.helpers import at, settings


def evaluate(spark, *columns) -> list:
    return list(spark.range(1).select(*columns).first())


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamp_conversions_ignore_session_time_zone(spark, session_zone):
    """This wall time falls in New York's daylight saving time gap."""
    wall_time = times.wall_time_literal(at("2023-03-12 02:30:00.120000"))
    with settings(spark, {"spark.sql.session.timeZone": session_zone}):
        instant = times.to_instant(wall_time, "Asia/Shanghai")
        shanghai_time, utc_time = (
            times.format_micros(times.to_wall_time(instant, zone))
            for zone in ("Asia/Shanghai", "UTC")
        )
        assert evaluate(spark, shanghai_time, utc_time) == [
            "2023-03-12 02:30:00.120000",
            "2023-03-11 18:30:00.120000",
        ]


def test_formatting_truncates_fractional_seconds(spark):
    wall_time = times.wall_time_literal(at("1969-12-31 23:59:59.999999"))
    assert evaluate(
        spark, times.format_seconds(wall_time), times.format_micros(wall_time)
    ) == [
        "1969-12-31 23:59:59",
        "1969-12-31 23:59:59.999999",
    ]


def test_parses_timestamps_with_up_to_six_fractional_digits(spark):
    valid = [
        "2023-01-02 03:04:05",
        "2023-01-02 03:04:05.1",
        "2023-01-02 03:04:05.000001",
    ]
    invalid = [
        "",
        "2023-01-02",
        "2023-02-30 03:04:05",
        "2023-01-02 03:04:05.1234567",
        "2023-01-02 03:04:05+08:00",
    ]
    parsed = evaluate(
        spark, *(times.parse_wall_time(lit(text)) for text in valid + invalid)
    )
    assert parsed == [at(text) for text in valid] + [None] * len(invalid)


def test_midpoint_rounds_down_to_whole_seconds(spark):
    start = times.wall_time_literal(at("2023-01-01 00:00"))
    end = times.wall_time_literal(at("2023-01-01 00:03:45"))
    assert evaluate(spark, times.midpoint(start, end)) == [at("2023-01-01 00:01:52")]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_round_to_int_rounds_half_away_from_zero(spark, ansi):
    in_range = {
        0.5: 1,
        2.5: 3,
        -2.5: -3,
        3.7: 4,
        0.49999999999999994: 0,
        2147483647.4: 2**31 - 1,
        None: None,
    }
    out_of_range = [2147483647.5, -2147483648.5, 3e9, math.inf, -math.inf, math.nan]
    literals = [lit(value).cast("double") for value in [*in_range, *out_of_range]]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, *map(round_to_int, literals)) == [
            *in_range.values(),
            *[None] * len(out_of_range),
        ]
        assert evaluate(spark, *map(overflows_int, literals)) == [False] * len(
            in_range
        ) + [True] * len(out_of_range)


def test_as_non_nullable_updates_schema_and_raises_on_null(spark):
    df = spark.createDataFrame([("",), (None,)], "id string")
    non_nullable_df = df.filter("id IS NOT NULL").select(as_non_nullable("id", TEXT))
    assert not non_nullable_df.schema["id"].nullable
    assert non_nullable_df.first().id == ""
    with pytest.raises(Exception, match="required column id is null"):
        df.select(as_non_nullable("id", TEXT)).collect()


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_positions(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        ("", ""),
    ]
    df = spark.createDataFrame(pairs, "x string, y string")
    for hash_column in fingerprint([col("x"), col("y")]):
        assert df.select(hash_column).distinct().count() == len(pairs)


@pytest.mark.parametrize("cuts", [[], [3], [1, 1, 5], [0, 2, 4, 6], list(range(9))])
def test_search_sorted_matches_bisect_right(spark, cuts):
    result_df = spark.range(-1, 11).select(
        "id", search_sorted(col("id"), array_literal(cuts, "array<bigint>"), len(cuts))
    )
    assert all(
        index == bisect.bisect_right(cuts, value)
        for value, index in result_df.collect()
    )
