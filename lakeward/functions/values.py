"""Column helpers for rounding, null checks, row fingerprints and binary search over sorted boundaries."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    from_json,
    get,
    lit,
    raise_error,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the names of the conditions that are true for each row."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, truncating towards zero. Exact for any ``bigint``."""
    return call_function("div", dividend, lit(divisor))


def overflows_int(value: Column) -> Column:
    """Check whether a double is non-null and rounds outside the 32-bit integer range.

    NaN counts as an overflow because Spark orders it above infinity.
    """
    return value.isNotNull() & ((value <= INT_MIN - 0.5) | (value >= INT_MAX + 0.5))


def round_to_int(value: Column) -> Column:
    """Round a double half away from zero, returning null on overflow. A plain cast would truncate 3.7 to 3."""
    return when(~overflows_int(value), F.round(value).cast("int"))


def as_non_nullable(name: str, data_type: DataType) -> Column:
    """Mark a string, numeric or datetime column as non-nullable, failing the job if it contains a null.

    The last ``coalesce`` argument is unreachable. It is needed because Spark infers nullability from it.
    """
    null_error = raise_error(lit(f"required column {name} is null"))
    return coalesce(col(name), null_error, _placeholder(data_type)).alias(name)


def fingerprint(columns: Sequence[Column]) -> tuple[Column, Column]:
    """Compute two independently seeded 64-bit row hashes, so comparisons avoid shuffling full rows.

    ``xxhash64`` skips nulls, so each value is prefixed with a null indicator to keep ``('a', null)``
    and ``(null, 'a')`` from colliding.
    """
    hash_inputs = [expr for column in columns for expr in (column.isNull(), column)]
    return xxhash64(lit(1), *hash_inputs), xxhash64(lit(2), *hash_inputs)


def array_literal(value: list, data_type: str) -> Column:
    """Encode a list of JSON values as one ``data_type`` literal, keeping the query plan small for any list length."""
    return from_json(lit(json.dumps(value)), data_type)


def search_sorted(value: Column, boundaries: Column, most: int) -> Column:
    """Count the ``boundaries`` that are less than or equal to ``value``, using binary search.

    ``boundaries`` must be a sorted array with no more than ``most`` elements.
    """

    def advance(position: Column, stride: Column) -> Column:
        return when(
            get(boundaries, position + stride - 1) <= value, position + stride
        ).otherwise(position)

    strides = [1 << bit for bit in reversed(range(most.bit_length()))]
    return aggregate(array_literal(strides, "array<int>"), lit(0), advance)


def _placeholder(data_type: DataType) -> Column:
    type_name = data_type.simpleString()
    return (
        F.expr(f"{type_name} '1970-01-01'")
        if type_name.startswith(("timestamp", "date"))
        else lit(0).cast(data_type)
    )
