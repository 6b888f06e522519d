"""Growth accounting and retention.

All metrics derive from date lists: one row per user with sorted ``dates_active``, complete through
the snapshot ``date``. A user's states depend only on their own row, so no step reshuffles by
user, and the reports never explode a user's inactive days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    element_at,
    explode,
    floor,
    get,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from tallyhouse.functions import lifecycle
from tallyhouse.functions.bitmasks import MASK_DAYS
from tallyhouse.functions.times import week_start
from tallyhouse.operators.periods import explode_periods

DAYS_PER_WEEK = 7


def compute_growth_states(date_lists_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each user's first and last active dates and daily and weekly states as of ``date``."""
    active_dates = col("dates_active")
    snapshot_date = col("date")
    last_active = element_at(active_dates, -1)
    is_active = last_active == snapshot_date
    gap_days = datediff(
        snapshot_date, try_element_at(active_dates, when(is_active, -2).otherwise(-1))
    )
    return date_lists_df.select(
        *keys,
        active_dates[0].alias("first_active_date"),
        last_active.alias("last_active_date"),
        lifecycle.daily_state(is_active, gap_days).alias("daily_active_state"),
        lifecycle.weekly_state(is_active, gap_days).alias("weekly_active_state"),
        active_dates,
        snapshot_date,
    )


def backfill_date_lists(
    date_lists_df: DataFrame, keys: Sequence[str], num_splits: int = 1
) -> DataFrame:
    """Rebuild daily date list snapshots from each user's first active date through ``date``.

    See ``explode_periods`` for how ``num_splits`` distributes the days across tasks.
    """
    days_df = explode_periods(
        date_lists_df, "_day", get("dates_active", 0), col("date"), num_splits
    )
    dates_as_of_day = F.filter(
        "dates_active", lambda active_date: active_date <= col("_day")
    )
    return days_df.select(
        *keys, dates_as_of_day.alias("dates_active"), col("_day").alias("date")
    )


def compute_daily_growth(date_lists_df: DataFrame) -> DataFrame:
    """Return the number of users entering each daily state and exact DAU, WAU and MAU per day.

    A user's state on any day is determined by their latest visit. Visits are pre-aggregated by
    date and by the gaps to adjacent visits, so only those counts are exploded into daily rows.
    """
    gap_days = datediff("_visit", get("dates_active", col("_index") - 1))
    visits_df = (
        _explode_active_dates(date_lists_df)
        .groupBy(
            col("date").alias("_last_day"),
            "_visit",
            lifecycle.daily_state(lit(True), gap_days).alias("_state"),
            least("_days_to_next", lit(MASK_DAYS)).alias("_days_covered"),
        )
        .agg(count("*").alias("_users"))
    )
    exploded_df = visits_df.withColumn(
        "date", explode(_days(col("_visit"), col("_days_covered")))
    )
    date_spine_df = (
        visits_df.filter(col("_state") == lifecycle.NEW)
        .agg(sequence(F.min("_visit"), F.max("_last_day")).alias("_days"))
        .select(explode("_days").alias("date"))
    )
    days_since_visit = datediff("date", "_visit")

    def count_users(condition: Column) -> Column:
        return F.sum(when(condition, col("_users")).otherwise(0))

    def count_users_entering(state: str) -> Column:
        return count_users((days_since_visit == 0) & (col("_state") == state))

    report_df = (
        exploded_df.unionByName(date_spine_df, allowMissingColumns=True)
        .groupBy("date")
        .agg(
            count_users_entering(lifecycle.NEW).alias("new_users"),
            count_users_entering(lifecycle.RETAINED).alias("retained_users"),
            count_users_entering(lifecycle.RESURRECTED).alias("resurrected_users"),
            count_users(days_since_visit == 1).alias("churned_users"),
            count_users(days_since_visit == 0).alias("daily_active"),
            count_users(days_since_visit < DAYS_PER_WEEK).alias("weekly_active"),
            count_users(days_since_visit < MASK_DAYS).alias("monthly_active"),
        )
    )
    gained_users = col("new_users") + col("resurrected_users")
    return report_df.withColumn("net_growth", gained_users - col("churned_users"))


def compute_retention_curve(
    date_lists_df: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute day-N retention: users observed N days after their first visit, and the share active.

    Returns one curve per group, defined by the ``by`` expressions on ``first_active_date``.
    """
    cohorts_df = _aggregate_cohort_activity(
        date_lists_df, cohort=col("dates_active")[0], period_days=1
    )
    cohorts_df = cohorts_df.withColumnRenamed("_cohort", "first_active_date")
    return cohorts_df.groupBy(*by, col("_age").alias("days_since_first_active")).agg(
        (F.sum("active_users") / F.sum("cohort_size")).alias("pct_active"),
        F.sum("cohort_size").alias("num_users"),
    )


def compute_retention_curve_from_states(
    states_df: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute retention per ``by`` group from stored daily ``compute_growth_states`` output."""
    cohort_age = datediff("date", "first_active_date").alias("days_since_first_active")
    is_active = col("daily_active_state").isin(*lifecycle.ACTIVE_DAILY_STATES)
    return states_df.groupBy(*by, cohort_age).agg(
        (count_if(is_active) / count("*")).alias("pct_active"),
        count("*").alias("num_users"),
    )


def compute_weekly_cohorts(date_lists_df: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of each user's first visit."""
    first_week = week_start(col("dates_active")[0])
    return _aggregate_cohort_activity(
        date_lists_df, cohort=first_week, period_days=DAYS_PER_WEEK
    ).select(
        col("_cohort").alias("cohort_week"),
        col("_age").alias("weeks_since_first"),
        "cohort_size",
        "active_users",
        (col("active_users") / col("cohort_size")).alias("pct_active"),
    )


def _aggregate_cohort_activity(
    date_lists_df: DataFrame, cohort: Column, period_days: int
) -> DataFrame:
    """Return ``cohort_size`` and ``active_users`` per ``_cohort`` start and ``_age`` in periods."""

    def cohort_age(day: str) -> Column:
        return floor(datediff(day, cohort) / period_days).cast("int")

    active_ages = array_distinct(transform("dates_active", cohort_age))
    cohorts_df = (
        date_lists_df.select(
            cohort.alias("_cohort"),
            cohort_age("date").alias("_last_age"),
            explode(active_ages).alias("_age"),
        )
        .groupBy("_cohort", "_last_age", "_age")
        .count()
        .groupBy("_cohort", "_last_age")
        .agg(map_from_entries(collect_list(struct("_age", "count"))).alias("_active"))
    )
    return cohorts_df.withColumn("_age", explode(sequence(lit(0), "_last_age"))).select(
        "_cohort",
        "_age",
        col("_active")[0].alias("cohort_size"),
        coalesce(try_element_at("_active", "_age"), lit(0)).alias("active_users"),
    )


def _explode_active_dates(date_lists_df: DataFrame) -> DataFrame:
    """Return one row per active date, with the days until the next one (or ``date`` + 1)."""
    next_date = coalesce(get("dates_active", col("_index") + 1), date_add("date", 1))
    visits_df = date_lists_df.select(
        "*", posexplode("dates_active").alias("_index", "_visit")
    )
    return visits_df.withColumn("_days_to_next", datediff(next_date, "_visit"))


def _days(start_date: Column, num_days: Column) -> Column:
    return sequence(start_date, date_add(start_date, num_days - 1))
