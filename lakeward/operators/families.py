"""Parent-child joins and aggregations that tolerate any skew in the number of children per parent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, stack

from lakeward.entities import CHILD, PARENT, Entity
from lakeward.functions.times import local_day
from lakeward.operators.joins import narrow_to, bloom_prefilter, skew_join
from lakeward.session import materialize_for_size_stats


def family_key(entity: Entity) -> Column:
    """Return either entity's parent key column, aliased to its name in the parent table."""
    return col(entity.family_key).alias(PARENT.key)


def as_foreign_key(parents: DataFrame) -> DataFrame:
    """Rename the parent key to the child table's foreign key so it can be used as a join key."""
    return parents.withColumnRenamed(PARENT.key, CHILD.family_key)


def join_children_to_parents(
    children: DataFrame, parents: DataFrame, *parent_cols: str | Column
) -> DataFrame:
    """Inner join ``children`` to ``parents``, returning the child columns and ``parent_cols``.

    The parents are materialized first to get their size. Unless there are very many, children of other
    parents are filtered out before the shuffle.
    """
    lookup_df = materialize_for_size_stats(
        as_foreign_key(parents.select(PARENT.key, *parent_cols))
    )
    joined_df = skew_join(
        bloom_prefilter(children, CHILD.family_key, lookup_df),
        lookup_df,
        CHILD.family_key,
        spread=CHILD.key,
    )
    return joined_df.select(*children.columns, *lookup_df.columns[1:])


def prefilter_children(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Drop nearly all children whose parent is not in ``parents``, without a shuffle."""
    return narrow_to(children, as_foreign_key(parents), CHILD.family_key)


def find_dangling_keys(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Return the distinct non-null foreign keys in ``children`` that have no matching parent."""
    foreign_keys = children.select(CHILD.family_key).dropna().distinct()
    return foreign_keys.join(as_foreign_key(parents), CHILD.family_key, "left_anti")


def find_orphans(children: DataFrame, dangling_keys: DataFrame) -> DataFrame:
    """Return children with a null or dangling foreign key, along with any extra columns of ``dangling_keys``.

    Dangling keys (see :func:`find_dangling_keys`) are far fewer than parents, so this usually avoids
    shuffling the children.
    """
    joined_df = skew_join(
        children,
        materialize_for_size_stats(dangling_keys).withColumn("_dangles", lit(True)),
        CHILD.family_key,
        "left",
    )
    return joined_df.filter(col("_dangles") | col(CHILD.family_key).isNull()).drop(
        "_dangles"
    )


def with_child_counts(
    parents: DataFrame, children: DataFrame, **conditions: Column
) -> DataFrame:
    """Add each parent's child count as ``children``, plus a count of matching children per named condition.

    Children are aggregated before the join, so even a heavily skewed parent shuffles only a few rows.
    """
    counts = children.groupBy(family_key(CHILD)).agg(
        count("*").alias("children"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    return parents.join(counts, PARENT.key, "left").fillna(0, ["children", *conditions])


def get_archive_days(lake_parents: DataFrame, zone: str) -> DataFrame:
    """Return one row per archived parent key with ``archive_day``, the local date of its earliest creation time."""
    return lake_parents.groupBy(PARENT.key).agg(
        local_day(F.min("create_time"), zone).alias("archive_day")
    )


def with_parent_days(children: DataFrame, parent_days: DataFrame) -> DataFrame:
    """Fill in each child's missing ``archive_day`` from its parent in ``parent_days``, where available."""
    existing_day = (
        col("archive_day") if "archive_day" in children.columns else lit(None)
    )
    lookup_df = as_foreign_key(
        parent_days.select(PARENT.key, col("archive_day").alias("_parent_day"))
    )
    joined_df = skew_join(
        children, lookup_df, CHILD.family_key, "left", spread=CHILD.key
    )
    return joined_df.withColumn(
        "archive_day", coalesce(existing_day, "_parent_day")
    ).drop("_parent_day")


def get_entity_weights(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Return row counts (``rows``) by ``entity`` for each parent and its children, at the parent's creation ``time``."""
    child_counts = with_child_counts(
        parents.select(PARENT.key, "create_time"), prefilter_children(children, parents)
    )
    per_entity = stack(
        lit(2), lit(PARENT.name), lit(1).cast("bigint"), lit(CHILD.name), "children"
    )
    return child_counts.select(
        per_entity.alias("entity", "rows"), col("create_time").alias("time")
    ).filter("rows > 0")
