"""Running totals, streaks and rolling sums that scale to heavily skewed keys.

A window partitioned by key would send all of a key's rows to one task. Instead, rows are evenly
range partitioned, and each partition is summed independently and offset by the preceding totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.sources.scratch import materialize


def compute_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Return the key and order columns with a per-key running total for each of the ``measures``.

    ``order_by`` must be unique within each key, and the summed values must not be null.
    """
    values_df = df.select(
        struct(*keys).alias("_key"),
        *order_by,
        *(measures[name].alias(name) for name in measures),
    )
    ranges_df = materialize(
        values_df.repartitionByRange("_key", *order_by).withColumn(
            "_range", spark_partition_id()
        ),
        "ranges",
    )
    running_window = (
        Window.partitionBy("_key", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = (
        (zeroifnull(col("_carry")[name]) + F.sum(name).over(running_window)).alias(name)
        for name in measures
    )
    # Only a range's first key can have rows in earlier ranges, so offsets are fewer than ranges.
    offsets_df = broadcast(_compute_range_offsets(ranges_df, list(measures)))
    return ranges_df.join(offsets_df, ["_key", "_range"], "left").select(
        "_key.*", *order_by, *running_totals
    )


def longest_streak(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], condition: Column
) -> DataFrame:
    """Return each key's ``num_rows`` and ``longest_streak`` of rows matching ``condition``.

    Uses gaps and islands: grouping by the running count of non-matching rows yields one streak of
    consecutive matches per group, plus the non-matching row before it, if any.
    """
    misses_df = compute_running_totals(
        df, keys, order_by, {"_misses": when(condition, 0).otherwise(1)}
    )
    streak_length = col("count") - (col("_misses") > 0).cast("long")
    return (
        misses_df.groupBy(*keys, "_misses")
        .count()
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("num_rows"),
            F.max(streak_length).alias("longest_streak"),
        )
    )


def compute_max_rolling_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    window_size: int,
) -> DataFrame:
    """Return each key's ``num_rows`` and its maximum rolling sum of ``value`` as ``best_total``.

    Each trailing window has ``window_size`` rows, or fewer at the start. The order columns in the
    result come from the last row of the earliest window with the maximum sum.
    """
    totals_df = compute_running_totals(
        df, keys, order_by, {"_position": lit(1), "_sum": value}
    )
    totals_df = totals_df.withColumn("_key", struct(*keys))
    lagged_df = totals_df.select(
        "_key",
        (col("_position") + window_size).alias("_position"),
        col("_sum").alias("_before"),
    )
    rolling_sum = col("_sum") - coalesce("_before", lit(0))
    sort_key = struct(rolling_sum.alias("best_total"), -col("_position"), *order_by)
    return (
        totals_df.join(lagged_df, ["_key", "_position"], "left")
        .groupBy(*keys)
        .agg(count("*").alias("num_rows"), F.max(sort_key).alias("_best"))
        .select(
            *keys, "num_rows", *(f"_best.{name}" for name in ("best_total", *order_by))
        )
    )


def _compute_range_offsets(ranges_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the totals from preceding ranges as ``_carry``, for keys that span multiple ranges."""
    preceding_window = (
        Window.partitionBy("_key")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in measures)
    )
    return (
        ranges_df.groupBy("_key", "_range")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            "_key",
            "_range",
            when(count("*").over(preceding_window) > 0, offset).alias("_carry"),
        )
        .filter(col("_carry").isNotNull())
    )
