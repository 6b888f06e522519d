"""Shifted event time for streaming windows.

A stream's watermark starts at 1970, so Spark would drop older events as late from the very first
micro-batch, such as year 1 timestamps from a client without a clock. Streams therefore shift event
time forward by 2000 years. The offset is a whole number of weeks, which keeps windows aligned.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, timestamp_micros, unix_micros

from tallyhouse.functions.times import utc_clock_time
from tallyhouse.jobs.feed import timed_hits

_STREAM_TIME_OFFSET = timedelta(days=730_485)


def parse_hit_stream(messages: DataFrame, lateness: str | None) -> DataFrame:
    """Parse messages into hits with a ``stream_time``, watermarked by ``lateness`` if given."""
    micros = unix_micros("event_time") + _STREAM_TIME_OFFSET // timedelta(
        microseconds=1
    )
    hits = timed_hits(messages).withColumn("stream_time", timestamp_micros(micros))
    return hits.withWatermark("stream_time", lateness) if lateness else hits


def stream_time_to_utc(column: str) -> Column:
    """Convert a shifted stream time column back to UTC wall-clock time."""
    return utc_clock_time(col(column)) - _STREAM_TIME_OFFSET
