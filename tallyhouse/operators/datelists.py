"""Cumulative lists of each entity's active dates, and their bitmask encoding."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, lit, sort_array, when

from tallyhouse.functions.arrays import extend
from tallyhouse.functions.bitmasks import count_active_days, dates_to_bitmask
from tallyhouse.operators.joins import merge_by_key


@dataclass(frozen=True)
class DateLists:
    """Builds snapshots with the ``keys``, their active ``dates`` (ascending) and a ``date``.

    The input is activity rows with the keys and an ``event_date``, and may contain duplicates.
    Keys must not be null.
    """

    keys: tuple[str, ...]
    dates: str = "dates_active"

    def snapshot(self, activity_df: DataFrame, day: date) -> DataFrame:
        """Build the snapshot for ``day`` from all activity on or before it."""
        return (
            activity_df.filter(col("event_date") <= day)
            .select(*self.keys, "event_date")
            .distinct()
            .groupBy(*self.keys)
            .agg(sort_array(collect_list("event_date")).alias(self.dates))
            .withColumn("date", lit(day))
        )

    def advance(
        self, previous_df: DataFrame, activity_df: DataFrame, day: date
    ) -> DataFrame:
        """Build the snapshot for ``day`` by merging its activity into the previous snapshot."""
        active_df = (
            activity_df.filter(col("event_date") == day).select(*self.keys).distinct()
        )
        new_dates = when(col("current").isNotNull(), array(lit(day)))
        date_lists_df = previous_df.select(*self.keys, self.dates)
        return merge_by_key(
            date_lists_df, active_df, self.keys, null_keys=False
        ).select(
            *self.keys,
            extend(col("previous")[self.dates], new_dates).alias(self.dates),
            lit(day).alias("date"),
        )

    def bitmasks(
        self, snapshots_df: DataFrame, include_today: bool = True
    ) -> DataFrame:
        """Encode each row's last 32 days as the ``datelist_int`` bitmask, without a shuffle."""
        mask = dates_to_bitmask(col(self.dates), col("date"), include_today)
        return snapshots_df.select(*self.keys, mask.alias("datelist_int"), "date")


def with_activity_metrics(bitmasks_df: DataFrame) -> DataFrame:
    """Add monthly, weekly and previous-week activity metrics derived from ``datelist_int``."""
    mask = col("datelist_int")
    monthly_count = count_active_days(mask)
    weekly_count = count_active_days(mask, 0, 6)
    return bitmasks_df.withColumns(
        {
            "monthly_active": monthly_count > 0,
            "l32": monthly_count,
            "weekly_active": weekly_count > 0,
            "l7": weekly_count,
            "weekly_active_previous_week": count_active_days(mask, 7, 13) > 0,
        }
    )
