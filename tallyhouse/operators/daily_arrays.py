"""Reduced fact tables: one row per entity and month, with month-to-date arrays of daily values."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    coalesce,
    col,
    count,
    date_add,
    dayofmonth,
    get,
    last_day,
    least,
    lit,
    posexplode,
    size,
    trunc,
    when,
)

from tallyhouse.functions.arrays import set_position
from tallyhouse.operators.joins import merge_by_key

MAX_DAYS_IN_MONTH = 31


@dataclass(frozen=True)
class DailyArrays:
    """Builds rows with the ``keys``, the ``month`` start date and one array per measure.

    The input is daily totals: one row per key and ``event_date``, with a column for each of the
    ``measures``. Missing days are set to ``fill``, which may be None. Keys must not be null.
    """

    keys: tuple[str, ...]
    measures: tuple[str, ...]
    month: str = "month_start"
    fill: int | None = 0

    def backfill(self, daily_df: DataFrame, end_date: date) -> DataFrame:
        """Build all months through ``end_date``. Only that date's month can have partial arrays."""
        day_conditions = [col("_day") == day for day in range(1, MAX_DAYS_IN_MONTH + 1)]
        length = dayofmonth(least(last_day(self.month), lit(end_date)))

        def build_array(measure: str) -> Column:
            totals = (
                self._filled(F.max(when(cond, col(measure)))) for cond in day_conditions
            )
            return F.slice(array(*totals), 1, length)

        return (
            daily_df.filter(col("event_date") <= end_date)
            .withColumn("_day", dayofmonth("event_date"))
            .withColumn(self.month, trunc("event_date", "month"))
            .groupBy(*self.keys, self.month)
            .agg(*(build_array(name).alias(name) for name in self.measures))
        )

    def set_day(
        self, stored_df: DataFrame, daily_df: DataFrame, day: date
    ) -> DataFrame:
        """Upsert the totals for ``day`` into the arrays and return the rows for that month.

        Inactive keys get the fill value and new keys are padded with it, so arrays stay aligned.
        Rerunning a day overwrites its values, so this can also be used to correct an earlier day.
        """
        month_start = day.replace(day=1)
        stored_df = stored_df.filter(col(self.month) == month_start).select(
            *self.keys, *self.measures
        )
        totals_df = daily_df.filter(col("event_date") == day)
        merged_df = merge_by_key(stored_df, totals_df, self.keys, null_keys=False)
        stored_length = stored_df.agg(F.max(size(self.measures[0]))).scalar()
        default_array = array_repeat(lit(self.fill), stored_length)

        def update_array(measure: str) -> Column:
            previous_array = coalesce(col("previous")[measure], default_array)
            total = self._filled(col("current")[measure])
            return set_position(previous_array, day.day, total, lit(self.fill))

        return merged_df.select(
            *self.keys,
            lit(month_start).alias(self.month),
            *(update_array(name).alias(name) for name in self.measures),
        )

    def _filled(self, total: Column) -> Column:
        return coalesce(total, lit(self.fill))


def sum_leading_days(
    df: DataFrame, keys: Sequence[str], array_col: str, output_cols: Sequence[str]
) -> DataFrame:
    """Sum the leading array positions into ``output_cols``, one each, without exploding.

    Null and missing elements are ignored. A position with no non-null values sums to null.
    """
    sums = (
        F.sum(get(array_col, index)).alias(name)
        for index, name in enumerate(output_cols)
    )
    return df.groupBy(*keys).agg(*sums)


def sum_arrays_by_day(
    df: DataFrame, keys: Sequence[str], month_col: str, array_col: str
) -> DataFrame:
    """Sum the arrays element-wise into one ``value`` per key and ``adjusted_date``."""
    return (
        df.select(*keys, month_col, posexplode(array_col).alias("_index", "_value"))
        .groupBy(*keys, date_add(month_col, "_index").alias("adjusted_date"))
        .agg(F.sum("_value").alias("value"))
    )


def audit_array_lengths(df: DataFrame, month_col: str, array_col: str) -> DataFrame:
    """Count rows by month and array length. Mixed lengths in a month mean a load skipped rows."""
    return (
        df.groupBy(month_col, array_size(array_col).alias("array_length"))
        .agg(count("*").alias("num_rows"))
        .withColumn("is_aligned", count("*").over(Window.partitionBy(month_col)) == 1)
    )
