"""Explode date or integer ranges into one row per period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
)
from pyspark.sql.types import DateType


def explode_periods(
    df: DataFrame, output_col: str, start: Column, end: Column, num_splits: int = 1
) -> DataFrame:
    """Return one row per date or integer from ``start`` to ``end`` inclusive, in ``output_col``.

    Each input partition is read by ``num_splits`` tasks, with periods assigned round-robin. This
    keeps a partition's rows for the same period together and avoids a shuffle.
    """
    is_date = df.select(start).schema[0].dataType == DateType()
    if is_date:
        start, end = unix_date(start), unix_date(end)
    if num_splits > 1:
        splits_df = df.sparkSession.range(0, num_splits, 1, num_splits)
        splits_df = splits_df.select(col("id").cast("int").alias("_share"))
        # Unlike a broadcast join, a Cartesian product runs one task per pair of partitions.
        df = df.crossJoin(splits_df.hint("shuffle_replicate_nl"))
        start = start + pmod(col("_share") - start, num_splits)
    periods = when(start <= end, sequence(start, end, lit(num_splits)))
    exploded_df = df.withColumn(output_col, explode(periods)).drop("_share")
    return (
        exploded_df.withColumn(output_col, date_from_unix_date(output_col))
        if is_date
        else exploded_df
    )
