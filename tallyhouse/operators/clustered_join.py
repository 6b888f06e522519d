"""A lookup join that clusters its output by period and shuffles the large side only once."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from tallyhouse.functions.conditions import all_of
from tallyhouse.operators.joins import (
    fits_in_broadcast,
    find_hot_keys_from_counts,
    join_lookup,
)
from tallyhouse.session import estimate_rows_per_partition, get_shuffle_partitions
from tallyhouse.sources.scratch import materialize


def join_clustered(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], period: Column
) -> DataFrame:
    """Left-join ``df`` to ``lookup``, with the output partitions clustered by ``period``.

    Large periods are split across several partitions. If the lookup is too large to broadcast,
    ``df`` is still shuffled directly to its output partitions, and the matching lookup rows are
    replicated to each. Finding those rows takes an extra pass over ``df``, so it must be
    deterministic. One row per period is broadcast, so ``period`` should have calendar-bounded
    cardinality.
    """
    if fits_in_broadcast(lookup):
        joined = join_lookup(df, lookup, keys, "left").withColumn("_period", period)
        return joined.hint("rebalance", "_period").drop("_period")

    df, group_cols = df.withColumn("_period", period), ["_period", *keys]
    key_counts = materialize(
        df.groupBy(*group_cols).agg(count("*").alias("_rows")), "key-counts"
    )
    target_rows = estimate_rows_per_partition(df)
    ranges = materialize(
        _compute_partition_ranges(key_counts, target_rows), "partition-ranges"
    )
    num_partitions, num_keys = ranges.agg(
        F.max(col("_first") + col("_parts")), F.sum("_keys")
    ).first()
    hot_keys = find_hot_keys_from_counts(key_counts, group_cols)

    def assign_partitions(side: DataFrame, salt: Column) -> DataFrame:
        """Add ``_part`` by hashing the key into its period's range, salting hot keys."""
        if hot_keys is None:
            side = side.withColumn("_salt", lit(0))
        else:
            side = _left_join_null_safe(side, hot_keys, group_cols).withColumn(
                "_salt", salt
            )
        offset = pmod(F.hash(*keys).cast("long") + col("_salt"), "_parts")
        partition_id = (col("_first") + offset).cast("int")
        return _left_join_null_safe(side, ranges, ["_period"]).withColumn(
            "_part", partition_id
        )

    num_salts = coalesce("_salts", lit(1))
    required_keys = assign_partitions(
        key_counts, explode(sequence(lit(0), num_salts - 1))
    ).select("_part", *keys)
    # Spark would size these tasks from the key columns alone, underestimating the joined rows.
    num_tasks = max(
        math.ceil((num_keys or 0) / target_rows),
        get_shuffle_partitions(df.sparkSession),
    )
    distinct_keys = required_keys.repartition(num_tasks, *keys).distinct()
    matched_lookup = join_lookup(distinct_keys, lookup, keys, hot_keys_in=required_keys)

    hashable_cols = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    # Hash the partition id too, so that exact duplicate rows can get different salts.
    assigned = assign_partitions(
        df, pmod(F.hash(spark_partition_id(), *hashable_cols), num_salts)
    )
    assigned = assigned.select("_part", *df.columns).drop("_period")
    left, right = (
        side.repartitionById(num_partitions or 1, "_part")
        for side in (assigned, matched_lookup)
    )
    return left.join(right, [*keys, "_part"], "left").drop("_part")


def _compute_partition_ranges(key_counts: DataFrame, target_rows: int) -> DataFrame:
    """Return each period's key count ``_keys``, ``_first`` partition and partition count ``_parts``.

    Each partition is allocated about ``target_rows`` rows, and always less than twice that.
    """
    periods = key_counts.groupBy("_period").agg(
        count("*").alias("_keys"), F.sum("_rows").alias("_rows")
    )
    # This unpartitioned window is safe because there is only one row per period.
    running_total = F.sum("_rows").over(Window.orderBy("_period"))
    start = floor((running_total - col("_rows")) / target_rows)
    num_partitions = greatest(floor(running_total / target_rows) - start, lit(1))
    return periods.select(
        "_period", "_keys", start.alias("_first"), num_partitions.alias("_parts")
    )


def _left_join_null_safe(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast a small ``lookup`` and left-join it on ``keys`` with null-safe equality."""
    aliases = {key: f"_small{key}" for key in keys}
    condition = all_of(equal_null(*pair) for pair in aliases.items())
    joined = df.join(broadcast(lookup.withColumnsRenamed(aliases)), condition, "left")
    return joined.drop(*aliases.values())
