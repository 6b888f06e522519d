"""Shared preprocessing for jobs that read web hits."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, to_date

from tallyhouse.functions.conditions import all_not_null

ONE_DAY = timedelta(days=1)


def with_event_date(hits: DataFrame, *required_columns: str) -> DataFrame:
    """Drop hits with a null in ``event_time`` or ``required_columns``, and add ``event_date``.

    Spark rewrites a later filter on that date as a timestamp range and pushes it down to the scan.
    """
    valid_hits = hits.filter(all_not_null("event_time", *required_columns))
    return valid_hits.withColumn("event_date", to_date("event_time"))


def count_daily_hits(hits: DataFrame, key: str, count_column: str) -> DataFrame:
    """Count hits per non-null ``key`` and ``event_date``, naming the result ``count_column``."""
    return (
        with_event_date(hits, key)
        .groupBy(key, "event_date")
        .agg(count("*").alias(count_column))
    )
