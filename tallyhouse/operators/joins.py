"""Joins that handle data skew caused by hot keys."""

import math
import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)

from tallyhouse.functions.conditions import all_of
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize, release

HOT_KEY_ROWS_SETTING = "spark.tallyhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
# Number of salts per task's worth of rows in a hot key. Using several reduces the imbalance when
# two salts hash to the same partition.
SALTS_PER_TASK = 4


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys_in: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has few rows per key.

    The lookup is broadcast if it is small enough. Otherwise hot keys are detected and salted. A
    stream's hot keys aren't known in advance, so all of its keys are salted. Each salt replicates
    the lookup, so the salt count scales with the square root of the task count.

    Detecting hot keys requires a scan of ``df``. If it is expensive to compute, pass a table with
    the same hot keys, such as its raw source table, as ``hot_keys_in``.
    """
    if fits_in_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    if df.isStreaming:
        num_salts = lit(
            math.isqrt(SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession))
        )
        sides = (side.withColumn("_salts", num_salts) for side in (df, lookup_df))
        return _join_on_salt(*sides, keys, how)
    hot_keys_df = find_hot_keys(df if hot_keys_in is None else hot_keys_in, keys)
    return join_salted(df, lookup_df, keys, hot_keys_df, how)


def fits_in_broadcast(df: DataFrame) -> bool:
    """Whether the optimizer sizes ``rows`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size_bytes) <= _get_broadcast_threshold(df.sparkSession)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return keys that could overload a task, with salt counts in ``_salts``, or None if none."""
    return find_hot_keys_from_counts(
        df.groupBy(*keys).agg(count("*").alias("_rows")), keys
    )


def find_hot_keys_from_counts(
    counts_df: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> DataFrame | None:
    """Find hot keys like ``find_hot_keys``, using precomputed per-key row counts in ``_rows``.

    A key is hot if its row count exceeds ``spark.tallyhouse.hotKeyRows`` and is at least a quarter
    of the average rows per task, counting only keys above that threshold. This limits the result
    to four keys per task regardless of table size, so it is safe to broadcast. ``tasks`` defaults
    to the session's shuffle partition count.
    """
    spark = counts_df.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    candidates_df = materialize(counts_df.filter(col("_rows") > threshold), "hot-keys")
    total_rows = candidates_df.agg(F.sum("_rows")).first()[0]
    if total_rows is None:
        release(candidates_df)
        return None
    max_salts = SALTS_PER_TASK * (tasks or get_shuffle_partitions(spark))
    num_salts = least(SALTS_PER_TASK * ceil(col("_rows") / threshold), lit(max_salts))
    return candidates_df.filter(col("_rows") >= total_rows / max_salts).select(
        *keys, num_salts.alias("_salts")
    )


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys_df: DataFrame | None,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join with salting, spreading each hot key across tasks and replicating its lookup rows.

    ``hot_keys_df`` comes from ``find_hot_keys`` and can be reused across joins of the same data.
    ``tasks`` sets the minimum join parallelism, regardless of how well the data compresses.
    """
    if hot_keys_df is None:
        return _join_with_partitions(df, lookup_df, keys, how, tasks)
    if hot_keys_df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        # The union widens the key types just as the join will, which can create duplicate keys.
        widened_df = hot_keys_df.unionByName(
            lookup_df.select(*keys).limit(0), allowMissingColumns=True
        )
        hot_keys_df = widened_df.groupBy(*keys).agg(F.max("_salts").alias("_salts"))
    sides = (
        side.join(broadcast(hot_keys_df), list(keys), "left")
        for side in (df, lookup_df)
    )
    return _join_on_salt(*sides, keys, how, tasks)


def merge_by_key(
    previous_df: DataFrame,
    current_df: DataFrame,
    keys: Sequence[str],
    null_keys: bool = True,
) -> DataFrame:
    """Full outer join two tables with one row per key, for use in incremental loads.

    Returns the keys and the structs ``previous`` and ``current``, each holding that side's row or
    null if unmatched. The join is null-safe by default. If keys are never null, ``null_keys=False``
    avoids shuffling a bucketed ``previous_df``, so only ``current_df`` is shuffled.
    """
    if not null_keys and (num_buckets := _get_hash_partition_count(previous_df)):
        current_df = current_df.repartition(num_buckets, *keys).hint("merge")
    left_df = previous_df.select(
        *keys, struct(*previous_df.columns).alias("previous")
    ).alias("l")
    right_df = current_df.select(
        *keys, struct(*current_df.columns).alias("current")
    ).alias("r")
    equals = equal_null if null_keys else operator.eq
    join_condition = all_of(equals(col(f"l.{key}"), col(f"r.{key}")) for key in keys)
    return left_df.join(right_df, join_condition, "full").select(
        *(coalesce(f"l.{key}", f"r.{key}").alias(key) for key in keys),
        "previous",
        "current",
    )


def _join_on_salt(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    tasks: int | None = None,
) -> DataFrame:
    """Join on the keys and a salt. Both sides hold the salt count in ``_salts``; null means one."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    num_salts = coalesce("_salts", lit(1))
    hash_cols = (
        df[index].cast("string") if "map<" in dtype or "variant" in dtype else df[index]
        for index, (_, dtype) in enumerate(df.dtypes)
    )
    # Unlike a random salt, a hash is deterministic across task retries. Including the partition
    # ID also spreads out exact duplicate rows.
    salted_df = df.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *hash_cols), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    sides = (side.drop("_salts") for side in (salted_df, replicated_df))
    return _join_with_partitions(*sides, [*keys, "_salt"], how, tasks).drop("_salt")


def _join_with_partitions(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    tasks: int | None,
) -> DataFrame:
    if tasks:
        df, lookup_df = (side.repartition(tasks, *keys) for side in (df, lookup_df))
    return df.join(lookup_df, list(keys), how)


def _get_hash_partition_count(df: DataFrame) -> int | None:
    """Return the partition count if ``df`` is hash partitioned, otherwise None."""
    partitioning = df._jdf.queryExecution().sparkPlan().outputPartitioning()
    return (
        partitioning.numPartitions()
        if partitioning.toString().startswith("hashpartitioning")
        else None
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
