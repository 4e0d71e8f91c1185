"""Convert rows between the source and lake schemas, and validate them against the lake's constraints."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, when

from lakeward.entities import Entity
from lakeward.functions.times import to_instant, to_wall_time
from lakeward.functions.values import (
    any_of,
    true_condition_names,
    as_non_nullable,
    overflows_int,
    round_to_int,
)


def to_lake(entity: Entity, df: DataFrame, zone: str) -> DataFrame:
    """Map source rows to the lake schema: rename columns, round numbers and convert wall times in ``zone`` to instants.

    Columns outside the entity's schema pass through unchanged.
    """
    time_exprs = {name: to_instant(col(name), zone) for name in entity.time_columns}
    numeric_exprs = {name: round_to_int(col(name)) for name in entity.rounded}
    return df.withColumns(time_exprs | numeric_exprs).withColumnsRenamed(
        dict(entity.renamed)
    )


def to_source(entity: Entity, df: DataFrame, zone: str) -> DataFrame:
    """Map lake rows back to the source schema. Precision lost to rounding is not restored."""
    time_exprs = {name: to_wall_time(col(name), zone) for name in entity.time_columns}
    numeric_exprs = {name: col(name).cast("double") for name in entity.rounded}
    source_names = {lake_name: name for name, lake_name in entity.renamed.items()}
    return df.withColumnsRenamed(source_names).withColumns(time_exprs | numeric_exprs)


def is_invalid(entity: Entity) -> Column:
    """Return a predicate matching source rows that fail validation. It is never null and can be pushed down."""
    return any_of(_validation_rules(entity).values())


def first_failed_rule(entity: Entity) -> Column:
    """Return the name of the first validation rule a source row fails, or null if the row is valid."""
    return coalesce(
        *(
            when(is_violated, name)
            for name, is_violated in _validation_rules(entity).items()
        )
    )


def refused(entity: Entity, df: DataFrame) -> DataFrame:
    """Return the invalid source rows, once per failed rule, with the rule name in ``reason``."""
    return df.filter(is_invalid(entity)).withColumn(
        "reason", explode(true_condition_names(_validation_rules(entity)))
    )


def require_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Mark columns as non-nullable. A null value fails any action that reads the column."""
    return df.withColumns(
        {name: as_non_nullable(name, df.schema[name].dataType) for name in columns}
    )


def select_with_entity_label(
    entity: Entity, df: DataFrame, *columns: str | Column
) -> DataFrame:
    """Select ``entity``, ``row_key`` and the given columns, so parents and children share one report schema."""
    return df.select(
        lit(entity.name).alias("entity"), col(entity.key).alias("row_key"), *columns
    )


def _validation_rules(entity: Entity) -> dict[str, Column]:
    null_checks = {f"null_{name}": col(name).isNull() for name in entity.required}
    overflow_checks = {
        f"{name}_out_of_range": overflows_int(col(name)) for name in entity.rounded
    }
    return null_checks | overflow_checks
