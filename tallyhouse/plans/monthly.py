"""Plans for the reduced fact tables, which hold a month of daily counts in each row."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import monthly
from tallyhouse.jobs.hits import ONE_DAY
from tallyhouse.jobs.monthly import SITE_HITS
from tallyhouse.operators.daily_arrays import sum_arrays_by_day, sum_leading_days
from tallyhouse.plans.parameters import LAST_DAY
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Warehouse


def monthly_user_site_hits_step(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Append one day's hits to each user's monthly array and write a new partition."""
    hits_df = read_raw(spark, data_dir, "web_events")
    warehouse = Warehouse.scratch(spark)
    monthly.seed_user_hits(warehouse, hits_df, day - ONE_DAY)
    monthly.advance_user_hits(warehouse, hits_df, day)
    return warehouse.table(monthly.MONTHLY_USER_HITS).read_partition(day)


def monthly_hits_position_sums(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Sum hits for days 1 and 2 of the month directly from the arrays, per daily partition."""
    warehouse = Warehouse.scratch(spark)
    monthly.backfill_user_hits(warehouse, read_raw(spark, data_dir, "web_events"), day)
    return sum_leading_days(
        warehouse.table(monthly.MONTHLY_USER_HITS).read(),
        ["date_partition", "month_start"],
        "hit_array",
        ["num_hits_day_1", "num_hits_day_2"],
    )


def array_metrics_upsert(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Upsert one day into the metric arrays, then repeat the upsert to demonstrate idempotency."""
    daily_hits_df = monthly.site_hits(read_raw(spark, data_dir, "web_events"))
    warehouse = Warehouse.scratch(spark)
    monthly.seed_metric(warehouse, SITE_HITS, daily_hits_df, day - ONE_DAY)
    monthly.merge_metric(warehouse, SITE_HITS, daily_hits_df, day)
    monthly.merge_metric(warehouse, SITE_HITS, daily_hits_df, day)
    return warehouse.table(monthly.ARRAY_METRICS).read()


def array_metrics_daily_totals(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Aggregate the stored metric arrays into one total per metric and day."""
    daily_hits_df = monthly.site_hits(read_raw(spark, data_dir, "web_events"))
    warehouse = Warehouse.scratch(spark)
    monthly.seed_metric(warehouse, SITE_HITS, daily_hits_df, day)
    metrics_df = warehouse.table(monthly.ARRAY_METRICS).read()
    return sum_arrays_by_day(metrics_df, ["metric_name"], "month_start", "metric_array")


def host_activity_reduced_step(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Merge one day into each host's monthly arrays of hits and unique visitors."""
    hits_df = read_raw(spark, data_dir, "web_events")
    warehouse = Warehouse.scratch(spark)
    monthly.seed_host_activity(warehouse, hits_df, day - ONE_DAY)
    monthly.merge_host_activity(warehouse, hits_df, day)
    return warehouse.table(monthly.HOST_ACTIVITY).read()
