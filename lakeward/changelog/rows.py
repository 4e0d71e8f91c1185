"""Convert before/after CDC envelopes into changelog rows. All functions support batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    when,
)

from lakeward.entities import Entity
from lakeward.functions.values import true_condition_names

INSERT = "+I"
UPDATE_BEFORE = "-U"
UPDATE_AFTER = "+U"
DELETE = "-D"

# Row kind emitted for each op's before image and after image.
BEFORE_KIND_BY_OP = {"u": UPDATE_BEFORE, "d": DELETE}
AFTER_KIND_BY_OP = {"r": INSERT, "c": INSERT, "u": UPDATE_AFTER}

# A key's rows are ordered by position in the log; within an update, the retraction comes first.
LOG_ORDER = ("seq", "is_live")

Predicate = Column | str | Callable[[Row], bool | None]


def to_changelog_rows(entity: Entity, changes: DataFrame) -> DataFrame:
    """Return one row per image with a non-null key: ``seq``, ``kind``, ``is_live``, ``committed_at`` and its fields.

    ``is_live`` is true if the key exists after the row is applied. Redelivered changes are not deduplicated.
    """
    return get_before_images(entity, changes).unionByName(
        get_after_images(entity, changes)
    )


def get_before_images(entity: Entity, changes: DataFrame) -> DataFrame:
    """Return the changelog rows that retract a version: deletes and the before images of updates."""
    return _extract_images(entity, changes, "before", BEFORE_KIND_BY_OP)


def get_after_images(entity: Entity, changes: DataFrame) -> DataFrame:
    """Return the changelog rows that add a version: snapshot reads, inserts and the after images of updates."""
    return _extract_images(entity, changes, "after", AFTER_KIND_BY_OP)


def is_not_delete() -> Column:
    """Match inserts and both images of an update. Excluding deletes keeps purged rows in the archive."""
    return col("kind") != DELETE


def filter_changelog(changelog: DataFrame, predicate: Predicate) -> DataFrame:
    """Filter rows by a Column, SQL expression or row-level Python function. A null result is treated as false."""
    return changelog.filter(_as_column(predicate, changelog.columns))


def route_changelog(
    changelog: DataFrame, predicates: Mapping[str, Predicate]
) -> DataFrame:
    """Emit each row once per matching predicate, with the predicate's name in ``filter_name``. Scans the input once."""
    matched_names = true_condition_names(
        {
            name: _as_column(predicate, changelog.columns)
            for name, predicate in predicates.items()
        }
    )
    return changelog.select(explode(matched_names).alias("filter_name"), "*")


def _extract_images(
    entity: Entity, changes: DataFrame, image_col: str, kind_by_op: Mapping[str, str]
) -> DataFrame:
    kind = coalesce(
        *(when(col("op") == op, row_kind) for op, row_kind in kind_by_op.items())
    )
    return changes.filter(
        col("op").isin(*kind_by_op) & col(f"{image_col}.{entity.key}").isNotNull()
    ).select(
        "seq",
        kind.alias("kind"),
        lit(image_col == "after").alias("is_live"),
        "committed_at",
        f"{image_col}.*",
    )


def _as_column(predicate: Predicate, columns: Sequence[str]) -> Column:
    """Convert a predicate to a Column. Columns and SQL run in the JVM; Python functions run as slower Arrow UDFs."""
    if isinstance(predicate, Column):
        return predicate
    if isinstance(predicate, str):
        return expr(predicate)

    def evaluate_predicate(batch: pa.Array) -> pa.Array:
        return pa.array(
            [bool(predicate(Row(**row))) for row in batch.to_pylist()], pa.bool_()
        )

    return arrow_udf(evaluate_predicate, "boolean")(struct(*columns))
