"""Plans for the web traffic reports."""

import re
import string
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tallyhouse.jobs import traffic
from tallyhouse.operators.custom_rules import Record, map_records, register_rule
from tallyhouse.plans.parameters import (
    CHANNEL_RULES,
    LAST_DAY,
    SIGNUP_COMPLETE_URL,
    SIGNUP_PAGE,
)
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Warehouse


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of hits followed by a same-day sign-up for each high-traffic page."""
    return traffic.find_converting_pages(
        _read_web_events(spark, data_dir), SIGNUP_COMPLETE_URL
    )


def funnel_conversion_with_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates for high-traffic pages, counting daily exit hits as unconverted."""
    return traffic.find_converting_pages(
        _read_web_events(spark, data_dir), SIGNUP_COMPLETE_URL, include_exits=True
    )


def channel_signup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sign-up funnel per channel, using first-touch attribution."""
    return traffic.build_channel_funnel(
        _read_web_events(spark, data_dir),
        CHANNEL_RULES,
        SIGNUP_PAGE,
        SIGNUP_COMPLETE_URL,
    )


def device_hits_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hit counts by OS, device and browser, and return them in descending order."""
    table = Warehouse.scratch(spark).table(traffic.DEVICE_DASHBOARD)
    devices_df = read_raw(spark, data_dir, "devices")
    table.replace(
        traffic.device_dashboard(_read_web_events(spark, data_dir), devices_df)
    )
    return table.read().orderBy(desc("number_of_hits"), *table.spec.key)


def referrer_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and distinct referrers per traffic channel."""
    return traffic.aggregate_by_channel(
        _read_web_events(spark, data_dir), CHANNEL_RULES
    )


def rolling_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily hits per channel and page, with rolling sums over the days with traffic."""
    devices_df = read_raw(spark, data_dir, "devices")
    return traffic.build_channel_page_report(
        _read_web_events(spark, data_dir), devices_df, CHANNEL_RULES
    )


def rolling_traffic_report_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily hits per channel and page, with rolling sums over seven calendar days."""
    hits_df = _read_web_events(spark, data_dir)
    devices_df = read_raw(spark, data_dir, "devices")
    return traffic.build_channel_page_report(
        hits_df, devices_df, CHANNEL_RULES, calendar=True
    )


def host_trend_smoothing(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Compute the seven-day moving average and week-over-week ratio of hits per host."""
    return traffic.compute_host_trends(_read_web_events(spark, data_dir), day)


def rolling_unique_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each host's daily, weekly and monthly unique visitors from stored daily sketches."""
    warehouse = Warehouse.scratch(spark)
    traffic.store_visitor_sketches(warehouse, _read_web_events(spark, data_dir))
    return traffic.estimate_rolling_visitors(warehouse)


def hits_per_visitor_percentiles_approx(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Estimate each host's percentiles of daily hits per visitor, which are robust to crawlers."""
    return traffic.compute_daily_hit_percentiles(_read_web_events(spark, data_dir))


def referrer_domain_custom_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per host and referrer domain, using a Python UDF called from SQL."""
    authority_pattern = re.compile(r"://([^/?#:]*)")
    ascii_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

    def extract_referrer_domain(referrer: str | None) -> str | None:
        match = authority_pattern.search(referrer or "")
        return match[1].translate(ascii_lower).removeprefix("www.") if match else None

    register_rule(spark, "referrer_domain", extract_referrer_domain, "string")
    # Pre-aggregate so the Python UDF runs once per (host, referrer) pair instead of once per hit.
    return spark.sql(
        """
        SELECT host, referrer_domain(referrer) AS referrer_domain, sum(hits) AS num_hits
        FROM (SELECT host, referrer, count(*) AS hits FROM {hits} GROUP BY host, referrer)
        GROUP BY ALL
        """,
        hits=_read_web_events(spark, data_dir),
    )


def search_terms_custom_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per page and search term, using a custom Python record mapper."""

    def parse_url(record: Record) -> Record:
        if record["url"] is None:
            return {"page": None, "search_term": None, "hits": record["count"]}
        page, _, query = record["url"].partition("?")
        terms = (
            param.removeprefix("q=")
            for param in query.split("&")
            if param.startswith("q=")
        )
        return {"page": page, "search_term": next(terms, None), "hits": record["count"]}

    url_counts_df = _read_web_events(spark, data_dir).groupBy("url").count()
    parsed_df = map_records(
        url_counts_df, parse_url, "page string, search_term string, hits bigint"
    )
    return parsed_df.groupBy("page", "search_term").agg(F.sum("hits").alias("num_hits"))


def _read_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "web_events")
