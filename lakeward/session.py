"""Helpers for the Spark session, shared scratch storage and query plan size estimates."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Performance tuning only; these settings don't affect results.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for these jobs, applying ``overrides`` on top of the default configuration."""
    return (
        SparkSession.builder.appName("lakeward")
        .config(map={**DEFAULT_SPARK_CONF, **(overrides or {})})
        .getOrCreate()
    )


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory configured in ``spark.checkpoint.dir``.

    If no checkpoint directory is set, only a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeward-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/lakeward-{uuid.uuid4().hex}"


def get_file_system(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` for a path."""
    return spark._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(
        spark._jsc.hadoopConfiguration()
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    return get_file_system(spark, path).exists(
        spark._jvm.org.apache.hadoop.fs.Path(path)
    )


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location when stored and used later."""
    return (
        get_file_system(spark, path)
        .makeQualified(spark._jvm.org.apache.hadoop.fs.Path(path))
        .toString()
    )


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to shared scratch storage, partitioned by ``partition_by``, and read it back.

    The result survives executor loss, is unaffected by later changes to its input tables,
    and has size statistics that let Spark choose the right join strategy.
    """
    spark = df.sparkSession
    path = scratch_path(spark)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, clean up shuffle files after each action instead of waiting for garbage collection.

    Intended for pipelines in which every step materializes its result, so shuffle output is never reused.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df``, or of its combined inputs, is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    plan = df._jdf.queryExecution().optimizedPlan()
    if _size_in_bytes(plan) <= threshold:
        return True
    leaves = plan.collectLeaves()
    return sum(
        _size_in_bytes(leaves.apply(index)) for index in range(leaves.size())
    ) <= max(threshold, 0)


def materialize_for_size_stats(df: DataFrame) -> DataFrame:
    """Materialize a subset of a large table so that joins are planned with accurate size statistics."""
    return df if is_broadcastable(df) else materialize(df)


def rebalance_for_write(df: DataFrame) -> DataFrame:
    """Rebalance a sparse subset of a large table to avoid writing many small files."""
    return df if is_broadcastable(df) else df.hint("rebalance")


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs and return their results. Waits for all before raising errors."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _size_in_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
