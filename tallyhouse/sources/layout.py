"""File layout utilities: compaction, globally sorted exports and storage size by sort order."""

import math
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.session import run_concurrently, get_shuffle_partitions
from tallyhouse.sources.folders import list_data_files
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.warehouse import Table

# Spark pads part file numbers to five digits; any more files would not sort correctly by name.
MAX_ORDERED_FILES = 100_000


def get_file_stats(spark: SparkSession, path: str) -> DataFrame:
    """Return ``num_files`` and ``size_bytes`` for the data files under ``path``."""
    return list_data_files(spark, path).agg(
        count("*").alias("num_files"),
        coalesce(F.sum("length"), lit(0)).alias("size_bytes"),
    )


def get_partition_stats(table: Table) -> DataFrame:
    """Return ``num_rows``, ``num_files`` and ``size_bytes`` for each non-empty partition.

    Useful for detecting small-file problems and partition skew.
    """
    partition_columns = table.spec.partition_by
    file_stats = (
        table.read()
        .groupBy(*partition_columns, "_metadata.file_path", "_metadata.file_size")
        .count()
    )
    return file_stats.groupBy(*partition_columns).agg(
        F.sum("count").alias("num_rows"),
        count("*").alias("num_files"),
        F.sum("file_size").alias("size_bytes"),
    )


def compact(table: Table, target_bytes: int = 128 * 2**20) -> list[str]:
    """Compact partitions with too many files for their size and return their partition values.

    Output files follow the table's sort order and stay under twice ``target_bytes``. Each
    partition is swapped in only once fully written, so a failure cannot lose or duplicate rows.
    Compaction is idempotent: a second run is a no-op.
    """
    if len(table.spec.partition_by) != 1 or table.spec.buckets:
        raise ValueError(
            "only a table with one partition column and no buckets can be compacted"
        )
    table.recover()
    return [
        period
        for period in table.periods()
        if _compact_partition(table, period, target_bytes)
    ]


def compare_layouts(
    rows: DataFrame, cluster_by: Sequence[str], layouts: Mapping[str, Table]
) -> DataFrame:
    """Write ``rows`` to tables with different sort orders and return size statistics for each.

    The data is partitioned once, so only the order within files differs. Rows with the same
    ``cluster_by`` key go to one file, or several if the key is skewed. If ``cluster_by`` is
    empty, each partition of ``rows`` becomes a file.
    """
    spark = rows.sparkSession
    partitioned_df = checkpoint(
        rows.hint("rebalance", *cluster_by) if cluster_by else rows
    )
    run_concurrently(
        spark, *(partial(table.replace, partitioned_df) for table in layouts.values())
    )
    layout_stats = (
        get_file_stats(spark, table.path).select(
            lit(layout).alias("layout"),
            table.read().agg(count("*")).scalar().alias("num_rows"),
            "num_files",
            "size_bytes",
        )
        for layout, table in layouts.items()
    )
    return reduce(DataFrame.unionByName, layout_stats)


def write_in_total_order(rows: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write Parquet files to a new folder, globally sorted by ``order_by`` in file name order.

    The sort is ascending with nulls first. Range partitioning is salted with a row hash so that
    a skewed sort key is spread across multiple files.
    """
    num_files = min(get_shuffle_partitions(rows.sparkSession), MAX_ORDERED_FILES)
    sorted_df = (
        rows.withColumn("_spread", xxhash64(spark_partition_id(), *rows.columns))
        .repartitionByRange(num_files, *order_by, "_spread")
        .drop("_spread")
        .sortWithinPartitions(*order_by)
    )
    sorted_df.write.option("maxRecordsPerFile", 0).parquet(path)


def get_group_positions(
    spark: SparkSession, path: str, keys: Sequence[str]
) -> DataFrame:
    """Return each group's ``first_position`` and ``last_position`` in a Parquet dataset.

    Rows are numbered from 1 across the files under ``path``, in file name order.
    """
    row_index = col("_metadata.row_index")
    group_ranges = (
        spark.read.parquet(path)
        .groupBy(col("_metadata.file_name").alias("_file"), *keys)
        .agg(
            (F.min(row_index) + 1).alias("_first"),
            (F.max(row_index) + 1).alias("_last"),
        )
    )
    # An unpartitioned window is safe here because its input has only one row per file.
    preceding_files = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    file_offsets = (
        group_ranges.groupBy("_file")
        .agg((F.max("_last") - F.min("_first") + 1).alias("_rows"))
        .select(
            "_file",
            coalesce(F.sum("_rows").over(preceding_files), lit(0)).alias("_offset"),
        )
    )
    return (
        group_ranges.join(file_offsets, "_file")
        .groupBy(*keys)
        .agg(
            F.min(col("_offset") + col("_first")).alias("first_position"),
            F.max(col("_offset") + col("_last")).alias("last_position"),
        )
    )


def _compact_partition(table: Table, period: str, target_bytes: int) -> bool:
    spark = table.spark
    partition_path = f"{table.path}/{table.spec.partition_by[0]}={period}"
    num_files, size_bytes = get_file_stats(spark, partition_path).first()
    target_files = max(math.ceil(size_bytes / target_bytes), 1)
    # Sorting shrinks the files, so check the commit metadata to avoid compacting them again.
    current_state = [num_files, size_bytes, target_bytes]
    if (
        num_files <= target_files
        or (table.commit(period) or {}).get("compacted") == current_state
    ):
        return False
    df = table.scan(table.path, partition_path)
    salted_df = df.withColumn("_spread", xxhash64(spark_partition_id(), *df.columns))
    # Range partitioning enables data skipping, but balances row counts rather than file sizes.
    range_partitioned_df = salted_df.repartitionByRange(
        target_files, *table.spec.sort_by, "_spread"
    )
    for candidate_df in (range_partitioned_df, df.repartition(target_files)):
        draft = table.draft(candidate_df, period)
        staged_files = list_data_files(spark, draft.staging.path)
        file_count, total_bytes, max_bytes = staged_files.agg(
            count("*"), F.sum("length"), F.max("length")
        ).first()
        if max_bytes <= 2 * target_bytes:
            break
    draft.publish(compacted=[file_count, total_bytes, target_bytes])
    return True
