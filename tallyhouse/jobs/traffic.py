"""Reports on web hits: devices, referrer channels, funnels, trends and visitor estimates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trunc, when

from tallyhouse.functions.conditions import all_not_null
from tallyhouse.functions.labels import SubstringRules, label_by_substring
from tallyhouse.jobs.hits import count_daily_hits, with_event_date
from tallyhouse.operators import funnels, sketches, trends
from tallyhouse.operators.grouping import aggregate_levels
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.warehouse import TableSpec, Warehouse

DEVICE_ATTRIBUTES = ("os_type", "device_type", "browser_type")
VISITOR_WINDOW_DAYS = (1, 7, 32)

DEVICE_DASHBOARD = TableSpec(
    "device_hits_dashboard",
    """aggregation_level string, os_type string, device_type string, browser_type string,
    number_of_hits bigint""",
    key=("aggregation_level", *DEVICE_ATTRIBUTES),
)
VISITOR_SKETCHES = TableSpec(
    "host_visitor_sketches",
    "host string, event_date date, num_hits bigint, visitors binary, month date",
    key=("host", "event_date"),
    partition_by=("month",),
)


def device_dashboard(hits: DataFrame, devices: DataFrame) -> DataFrame:
    """Count hits by operating system, device type and browser, combined and individually.

    Hits are pre-aggregated, so the join and the grouping sets process one row per device.
    """
    device_hits = hits.filter(all_not_null("device_id")).groupBy("device_id").count()
    device_attributes = _count_device_rows(
        devices.fillna("unknown", DEVICE_ATTRIBUTES), *DEVICE_ATTRIBUTES
    )
    levels = {"os_type__device_type__browser": DEVICE_ATTRIBUTES}
    levels.update({attribute: (attribute,) for attribute in DEVICE_ATTRIBUTES})
    number_of_hits = F.sum(col("count") * col("listings")).alias("number_of_hits")
    totals = aggregate_levels(
        device_hits.join(device_attributes, "device_id"), levels, number_of_hits
    )
    return totals.fillna("(overall)", DEVICE_ATTRIBUTES)


def aggregate_by_channel(hits: DataFrame, rules: SubstringRules) -> DataFrame:
    """Count hits and distinct referrers per channel. An unmatched referrer is its own channel."""
    referrer = col("referrer")
    return (
        hits.groupBy(referrer)
        .count()
        .groupBy(
            label_by_substring(referrer, rules, otherwise=referrer).alias("channel")
        )
        .agg(F.sum("count").alias("num_hits"), count(referrer).alias("num_referrers"))
    )


def build_channel_page_report(
    hits: DataFrame,
    devices: DataFrame,
    rules: SubstringRules,
    min_total: int = 500,
    calendar: bool = False,
) -> DataFrame:
    """Run ``build_rolling_report`` per referrer channel and page on hits matching ``devices``."""
    referrer = col("referrer")
    channel_hits = with_event_date(hits, "referrer", "device_id").select(
        label_by_substring(referrer, rules, otherwise=referrer).alias("referrer"),
        "url",
        "event_date",
        "device_id",
    )
    daily = (
        join_lookup(channel_hits, _count_device_rows(devices), ["device_id"])
        .groupBy("referrer", "url", "event_date")
        .agg(F.sum("listings").alias("num_hits"))
    )
    return trends.build_rolling_report(daily, ["referrer", "url"], min_total, calendar)


def compute_host_trends(hits: DataFrame, last_day: date) -> DataFrame:
    """Return gap-filled daily hits per host through ``last_day``, with a weekly moving average."""
    daily = count_daily_hits(hits, "host", "num_hits")
    return trends.with_weekly_moving_average(
        trends.fill_missing_dates(daily, ["host"], last_day), ["host"]
    )


def find_converting_pages(
    hits: DataFrame, goal_page: str, min_hits: int = 100, include_exits: bool = False
) -> DataFrame:
    """Return pages with over ``min_hits`` hits and any same-day conversion to ``goal_page``."""
    pages = funnels.compute_page_conversion(hits, goal_page, include_exits)
    return pages.filter((col("num_hits") > min_hits) & (col("conversion_rate") > 0))


def build_channel_funnel(
    hits: DataFrame, rules: SubstringRules, signup_page: str, goal_page: str
) -> DataFrame:
    """Count users who visited the sign-up page and users who signed up, by first-touch channel."""
    referrer = col("first_referrer")
    default_channel = when(referrer.isNull(), "Direct").otherwise("Other")
    return (
        funnels.summarize_user_journeys(hits, signup_page, goal_page)
        .groupBy(
            label_by_substring(referrer, rules, otherwise=default_channel).alias(
                "channel"
            )
        )
        .agg(
            count("*").alias("num_users"),
            count_if("reached_step").alias("visited_signup"),
            count_if("reached_goal").alias("completed_signup"),
        )
        .withColumn("conversion_rate", col("completed_signup") / col("num_users"))
    )


def store_visitor_sketches(warehouse: Warehouse, hits: DataFrame) -> None:
    """Upsert a distinct-visitor sketch per host and day. ``hits`` must contain complete days."""
    daily = (
        with_event_date(hits, "host", "user_id")
        .groupBy("host", "event_date")
        .agg(
            count("*").alias("num_hits"),
            sketches.distinct_sketch("user_id").alias("visitors"),
        )
    )
    warehouse.table(VISITOR_SKETCHES).upsert(
        daily.withColumn("month", trunc("event_date", "month"))
    )


def estimate_rolling_visitors(warehouse: Warehouse) -> DataFrame:
    """Estimate daily, weekly and monthly visitors per host using only the stored sketches."""
    estimates = (
        sketches.rolling_distinct("visitors", ["host"], days).alias(f"visitors_{days}d")
        for days in VISITOR_WINDOW_DAYS
    )
    daily_sketches = warehouse.table(VISITOR_SKETCHES).read()
    return daily_sketches.select("host", "event_date", "num_hits", *estimates)


def compute_daily_hit_percentiles(hits: DataFrame) -> DataFrame:
    """Compute percentiles of daily hits per visitor for each host."""
    user_days = (
        with_event_date(hits, "host", "user_id")
        .groupBy("host", "user_id", "event_date")
        .count()
    )
    summary = sketches.percentile_summary(user_days, ["host"], "count", (50, 90, 99))
    return summary.withColumnsRenamed(
        {"num_values": "num_user_days", "max_value": "max_hits"}
    )


def _count_device_rows(devices: DataFrame, *attributes: str) -> DataFrame:
    """Count rows per device. Hits are weighted by this count instead of fanning out in a join."""
    return devices.groupBy("device_id", *attributes).agg(count("*").alias("listings"))
