"""SparkSession builder and helpers for configuration, task sizing, caching and concurrency."""

import math
import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

TASK_ROWS_SETTING = "spark.tallyhouse.taskRows"
DEFAULT_TASK_ROWS = 500_000
# Approximate size of a narrow row in a compressed shuffle file.
SHUFFLED_ROW_BYTES = 16

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# In local mode the data is small, so startup and file creation dominate the runtime.
LOCAL_SETTINGS = {
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 1),
    "spark.tallyhouse.buckets": "4",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tallyhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target row count for a task that buffers all its rows to sort or group them."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def estimate_rows_per_partition(rows: DataFrame) -> int:
    """Estimate how many rows fit the advisory partition size, capped at the per-task target."""
    spark = rows.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    size_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )
    return min(
        math.ceil(size_bytes / rows._jdf.schema().defaultSize()),
        get_rows_per_task(spark),
    )


def estimate_num_tasks(spark: SparkSession, num_rows: int) -> int:
    """Estimate the number of tasks needed for ``num_rows``, with a minimum of one per core.

    Spark sizes tasks by compressed bytes, which underestimates the memory narrow rows need.
    """
    return max(
        math.ceil(num_rows / get_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` and restore the previous configuration on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def small_tasks(spark: SparkSession, num_rows: int) -> Iterator[int]:
    """Temporarily tune scan and shuffle parallelism for ``num_rows`` and yield the task count.

    This covers tasks that ``repartition`` can't resize: file scans that buffer rows for a shuffle
    write, and final aggregations. A Parquet row group is never split across tasks.
    """
    num_tasks = estimate_num_tasks(spark, num_rows)
    advisory_bytes = get_rows_per_task(spark) * SHUFFLED_ROW_BYTES
    settings = {
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.shuffle.partitions": str(
            max(num_tasks, get_shuffle_partitions(spark))
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(advisory_bytes),
    }
    with session_settings(spark, settings):
        yield num_tasks


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``cached``, but persist with ``DISK_ONLY`` so the data need not fit in memory."""
    # Spark already compresses stored blocks; adding columnar compression on top is slow.
    uncompressed_settings = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    with session_settings(rows.sparkSession, uncompressed_settings):
        rows.persist(StorageLevel.DISK_ONLY)
        try:
            yield rows
        finally:
            rows.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently so straggler tasks don't leave the cluster idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    inherit_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [pool.submit(inherit_job_properties(action)) for action in actions]
        return [future.result() for future in futures]
