"""Plans for date lists, bitmasks, growth accounting, retention and the models built on them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, dayname

from tallyhouse.jobs import activity, daily
from tallyhouse.jobs.activity import (
    BROWSER_DATE_LISTS,
    HOST_LOADER,
    USER_DATE_LISTS,
    USER_LOADER,
    DateListLoader,
)
from tallyhouse.jobs.hits import ONE_DAY
from tallyhouse.operators import activity_models, growth
from tallyhouse.operators.datelists import with_activity_metrics
from tallyhouse.plans.parameters import LAST_DAY
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Warehouse


def users_cumulated_step(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Incrementally load one day into each user's cumulative list of active dates."""
    return _step(spark, data_dir, USER_LOADER, day)


def user_devices_cumulated_step(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Incrementally load one day into the cumulative date list for each user and browser."""
    return _step(spark, data_dir, _build_user_browsers_load(spark, data_dir), day)


def hosts_cumulated_step(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Incrementally load one day into each host's cumulative list of dates with traffic."""
    return _step(spark, data_dir, HOST_LOADER, day)


def user_datelist_int(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Encode each user's stored date list as a 32-day bitmask and write it to the warehouse."""
    hits = read_raw(spark, data_dir, "web_events")
    warehouse = Warehouse.scratch(spark)
    USER_LOADER.seed(warehouse, hits, day)
    activity.load_bitmasks(warehouse, day)
    return warehouse.table(activity.USER_DATELIST_INT).read_partition(day)


def user_devices_datelist_int(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Encode the last 32 days of activity as a bitmask per user and browser."""
    snapshot = _load_snapshot(
        spark, data_dir, _build_user_browsers_load(spark, data_dir), day
    )
    return BROWSER_DATE_LISTS.bitmasks(snapshot)


def user_browser_activity_maps(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Return one row per user, with maps of date lists and bitmasks keyed by browser."""
    hits = read_raw(spark, data_dir, "web_events")
    return activity.build_browser_maps(
        _build_user_browsers_load(spark, data_dir).snapshot(hits, day)
    )


def user_activity_metrics(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Compute monthly, weekly and previous-week activity from each user's bitmask."""
    bitmasks = USER_DATE_LISTS.bitmasks(_build_date_lists(spark, data_dir, day))
    return with_activity_metrics(bitmasks.drop("date"))


def user_activity_metrics_before_today(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Compute user activity metrics from a bitmask that excludes the snapshot date."""
    bitmasks = USER_DATE_LISTS.bitmasks(
        _build_date_lists(spark, data_dir, day), include_today=False
    )
    return with_activity_metrics(bitmasks.drop("date"))


def growth_accounting_step(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Incrementally load each user's daily and weekly lifecycle state for one day."""
    hits = read_raw(spark, data_dir, "web_events")
    warehouse = Warehouse.scratch(spark)
    activity.write_growth_states(
        warehouse, USER_LOADER.snapshot(hits, day - ONE_DAY), day - ONE_DAY
    )
    activity.advance_growth(warehouse, hits, day)
    return warehouse.table(activity.GROWTH_ACCOUNTING).read_partition(day)


def growth_accounting_backfill(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Backfill each user's lifecycle states for all days in one run."""
    warehouse = Warehouse.scratch(spark)
    activity.backfill_growth(warehouse, read_raw(spark, data_dir, "web_events"), day)
    return warehouse.table(activity.GROWTH_ACCOUNTING).read().drop("dates_active")


def daily_load_catch_up(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Load a four-day backlog, interrupting after the third day's first table and then resuming."""
    hits = read_raw(spark, data_dir, "web_events")
    warehouse = Warehouse.scratch(spark)
    first_day = day - 3 * ONE_DAY
    daily.seed_user_tables(warehouse, hits, first_day - ONE_DAY)
    for loaded_day, _ in daily.catch_up_stepwise(
        warehouse, hits, daily.USER_STEPS, first_day, day
    ):
        if loaded_day == day - ONE_DAY:
            break
    daily.catch_up(warehouse, hits, daily.USER_STEPS, first_day, day)
    return daily.build_user_summary(warehouse, first_day, day)


def retention_curve(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Report the share of users who are active N days after their first visit."""
    return growth.compute_retention_curve(_build_date_lists(spark, data_dir, day))


def retention_by_first_weekday(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Report a retention curve per weekday of the first visit."""
    weekday = dayname("first_active_date").alias("first_weekday")
    return growth.compute_retention_curve(
        _build_date_lists(spark, data_dir, day), by=[weekday]
    )


def cohort_retention_matrix(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Compute weekly retention for each weekly cohort of new users."""
    return growth.compute_weekly_cohorts(_build_date_lists(spark, data_dir, day))


def daily_growth_report(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Report active users and lifecycle state transitions per day."""
    return growth.compute_daily_growth(_build_date_lists(spark, data_dir, day))


def user_return_prediction(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Compare predicted and actual user returns for the week ending on ``day``.

    Predictions are made as of seven days before ``day``.
    """
    as_of = day - 7 * ONE_DAY
    predictions = activity_models.predict_return_probability(
        _load_snapshot(spark, data_dir, USER_LOADER, day), as_of
    )
    returned = array_max("dates_active") > as_of
    return predictions.select(
        "user_id", "return_probability", returned.alias("returned")
    )


def user_activity_segments(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Cluster monthly active users into eight segments by their 32-day activity patterns."""
    bitmasks = USER_DATE_LISTS.bitmasks(
        _load_snapshot(spark, data_dir, USER_LOADER, day)
    ).drop("date")
    return activity_models.cluster_activity_patterns(
        bitmasks.filter(col("datelist_int") != 0)
    )


def _step(
    spark: SparkSession, data_dir: str, load: DateListLoader, day: date
) -> DataFrame:
    hits = read_raw(spark, data_dir, "web_events")
    warehouse = Warehouse.scratch(spark)
    load.seed(warehouse, hits, day - ONE_DAY)
    load.advance(warehouse, hits, day)
    return warehouse.table(load.table).read_partition(day)


def _build_date_lists(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    return USER_LOADER.snapshot(read_raw(spark, data_dir, "web_events"), day)


def _load_snapshot(
    spark: SparkSession, data_dir: str, load: DateListLoader, day: date
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    load.seed(warehouse, read_raw(spark, data_dir, "web_events"), day)
    return warehouse.table(load.table).read_partition(day)


def _build_user_browsers_load(spark: SparkSession, data_dir: str) -> DateListLoader:
    return activity.build_user_browser_loader(read_raw(spark, data_dir, "devices"))
