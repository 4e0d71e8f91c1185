"""Streaming sources for change data capture (CDC) events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft
from pyspark.sql.types import StructType

BYTES_PER_BATCH = 64 * 2**30
PARTITION_BITS = 16


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``path`` with the given schema. A backlog is read in size-limited micro-batches."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    return spark.readStream.schema(schema).options(**rate_limit).parquet(path)


def kafka_messages(kafka_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to raw change messages, identified by offset and partition."""
    return kafka_df.select(
        (shiftleft("offset", PARTITION_BITS) + col("partition")).alias("message_id"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
    )
