"""Deduplication that keeps one complete row per key.

Uses an aggregate instead of a window function. Partial aggregation runs before the shuffle, so
each task shuffles one row per key regardless of the number of duplicates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Keep the row with the maximum ``by`` values for each key.

    The remaining columns break ties from left to right, so input order does not affect the result.
    Nulls sort lowest, and null keys are treated as equal.
    """
    return _deduplicate(F.max, df, keys, by)


def deduplicate_by_min(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Keep the minimum row for each key, using the same ordering as ``deduplicate_by_max``."""
    return _deduplicate(F.min, df, keys, by)


def _deduplicate(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    tie_breakers = [name for name in df.columns if name not in (*keys, *by)]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(struct(*by, *tie_breakers)).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*").select(*df.columns)
