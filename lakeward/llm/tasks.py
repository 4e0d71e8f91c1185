"""Run Arrow and NumPy code inside Spark tasks, on slices of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeward.llm.arrays import slices_by_size
from lakeward.session import get_file_system, scratch_path, shuffle_partitions

# Intermediate arrays are tens of times larger than the input text; at this size they roughly fit in the CPU cache.
SLICE_BYTES = 1 << 19

Columns = Mapping[str, object] | pa.Table


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into slices of about ``target_bytes`` bytes of text. Individual texts are never split."""
    return slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], Columns],
    schema: str,
    target_bytes=SLICE_BYTES,
) -> Column:
    """Map each text to a struct. ``func`` takes a slice of texts and returns the fields of ``schema`` by name."""
    spark_schema, arrow_schema = _prepare_schemas(schema)

    def apply(texts: pa.Array) -> pa.Array:
        batches = (
            _to_record_batch(func(texts[row_slice]), arrow_schema)
            for row_slice in text_slices(texts, target_bytes)
        )
        return pa.chunked_array(
            [batch.to_struct_array() for batch in batches], pa.struct(arrow_schema)
        ).combine_chunks()

    return arrow_udf(apply, spark_schema)(
        (col(text) if isinstance(text, str) else text).cast("string")
    )


def select_document_fields(docs: DataFrame, result: Column) -> DataFrame:
    """Select ``doc_id`` and the fields of the ``result`` struct, avoiding collisions with other ``docs`` columns."""
    return docs.select("doc_id", result.alias("result")).select("doc_id", "result.*")


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields its output columns by name."""
    spark_schema, arrow_schema = _prepare_schemas(schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        spark_schema,
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[object, pa.Table], Columns],
    schema: str | StructType,
    min_partitions: int = 1,
) -> DataFrame:
    """Run ``applyInArrow`` over at least ``min_partitions`` partitions. The caller must bound the group size.

    The partition count is fixed because a group's row count is a poor estimate of its processing cost.
    """
    spark_schema, arrow_schema = _prepare_schemas(schema)

    def apply(group_key, table):
        return pa.Table.from_batches(
            [_to_record_batch(func(group_key[0].as_py(), table), arrow_schema)]
        )

    partitioned_df = df.repartition(
        max(min_partitions, shuffle_partitions(df.sparkSession)), key
    )
    return partitioned_df.groupBy(key).applyInArrow(apply, spark_schema)


def map_shards(
    df: DataFrame, n_shards: int, func: Callable[[int, pa.Table], Columns], schema: str
) -> DataFrame:
    """Call ``func`` for each ``shard`` in ``range(n_shards)``, including empty ones. Rows must not contain nulls."""
    all_shards_df = df.sparkSession.range(n_shards, numPartitions=1).select(
        col("id").cast("int").alias("shard")
    )
    padded_df = df.unionByName(all_shards_df, allowMissingColumns=True)
    return map_groups(
        padded_df,
        "shard",
        lambda shard, table: func(shard, table.drop_null()),
        schema,
        n_shards,
    )


def numbers(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named numeric columns as NumPy arrays. The columns must not contain nulls."""
    return [table[name].to_numpy() for name in names]


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    # Arrow's pool retains freed memory; release it so NumPy and the executor's other workers can use it.
    pa.default_memory_pool().release_unused()
    return pa.RecordBatch.from_arrays(
        [_to_arrow_array(columns[field.name], field.type) for field in arrow_schema],
        schema=arrow_schema,
    )


def _to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _prepare_schemas(schema: str | StructType) -> tuple[StructType, pa.Schema]:
    _ship_library(SparkSession.active().sparkContext)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark_schema, to_arrow_schema(spark_schema)


@cache
def _ship_library(context: SparkContext) -> None:
    """Distribute this package to the executors so it does not need to be installed on them."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{scratch_path(spark)}.zip"
    file = get_file_system(spark, path).create(
        context._jvm.org.apache.hadoop.fs.Path(path)
    )
    try:
        file.write(zip_buffer.getvalue())
    finally:
        file.close()
    context.addPyFile(path)
