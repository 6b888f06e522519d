"""Rolling sums over daily time series with key columns, ``event_date`` and ``num_hits``.

There is one row per key and date, so window partition size is bounded by the number of dates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    lead,
    lit,
    posexplode,
    sequence,
    trunc,
    try_divide,
    unix_date,
    when,
)


def trailing_days_window(
    keys: Sequence[str], start_offset: int, end_offset: int = 0
) -> WindowSpec:
    """Return a per-key window from ``start_offset`` to ``end_offset`` calendar days back."""
    date_window = Window.partitionBy(*keys).orderBy(unix_date("event_date"))
    return date_window.rangeBetween(-start_offset, -end_offset)


def build_rolling_report(
    daily_df: DataFrame, keys: Sequence[str], min_total: int = 0, calendar: bool = False
) -> DataFrame:
    """Add running totals, weekly sums and hit shares for keys with more than ``min_total`` hits.

    By default, weekly windows are row-based and count only days with traffic: the current week is
    the last seven rows, and the previous week spans 13 to 6 rows preceding. With ``calendar``, they
    are the last seven calendar days and the seven days before that.
    """
    key_window = Window.partitionBy(*keys)
    date_window = key_window.orderBy("event_date")
    if calendar:
        week_window = trailing_days_window(keys, 6)
        prev_week_window = trailing_days_window(keys, 13, 7)
    else:
        week_window = date_window.rowsBetween(-6, 0)
        prev_week_window = date_window.rowsBetween(-13, -6)
    month_window = Window.partitionBy(*keys, trunc("event_date", "month"))
    hits, total = col("num_hits"), F.sum("num_hits")
    filtered_df = daily_df.withColumn("_total", total.over(key_window)).filter(
        col("_total") > min_total
    )
    return filtered_df.select(
        *daily_df.columns,
        total.over(date_window).alias("running_total"),
        total.over(week_window).alias("weekly_rolling_count"),
        total.over(prev_week_window).alias("previous_weekly_rolling_count"),
        (hits / total.over(month_window)).alias("pct_of_month"),
        (hits / col("_total")).alias("pct_of_total"),
    )


def fill_missing_dates(
    daily_df: DataFrame, keys: Sequence[str], end_date: date
) -> DataFrame:
    """Return one row per day from each key's first date through ``end_date``, zero-filling gaps."""
    next_date = lead("event_date").over(Window.partitionBy(*keys).orderBy("event_date"))
    intervals_df = daily_df.filter(col("event_date") <= end_date).withColumn(
        "_until", coalesce(date_sub(next_date, 1), lit(end_date))
    )
    exploded_dates = posexplode(sequence("event_date", "_until")).alias(
        "_offset", "event_date"
    )
    hits = when(col("_offset") == 0, col("num_hits")).otherwise(0)
    return intervals_df.select(*keys, "num_hits", exploded_dates).select(
        *keys, "event_date", hits.alias("num_hits")
    )


def with_weekly_moving_average(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add current and previous seven-day sums, the moving average and the week-over-week ratio."""
    week_hits = F.sum("num_hits").over(trailing_days_window(keys, 6))
    prev_week_hits = coalesce(
        F.sum("num_hits").over(trailing_days_window(keys, 13, 7)), lit(0)
    )
    return daily_df.withColumns(
        {"week_hits": week_hits, "previous_week_hits": prev_week_hits}
    ).withColumns(
        {
            "moving_average": col("week_hits") / 7,
            "week_over_week": try_divide("week_hits", "previous_week_hits"),
        }
    )
