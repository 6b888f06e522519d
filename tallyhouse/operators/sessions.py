"""Batch sessionization. See ``tallyhouse.streaming.sessions`` for the streaming equivalent."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    pmod,
    timestamp_micros,
    unix_micros,
)


def sessionize(
    events_df: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Return one row per session, with ``session_start``, ``session_end`` and ``num_events``.

    Inactivity longer than ``gap`` starts a new session, and a session ends ``gap`` after its last
    event. Events in the same ``gap``-wide time bucket always share a session, so they are first
    aggregated to one row per key and bucket, which limits the cost of hot keys.
    """
    gap_micros = gap // timedelta(microseconds=1)
    event_micros = unix_micros(time_col)
    buckets_df = (
        events_df.filter(col(time_col).isNotNull())
        .groupBy(*keys, (event_micros - pmod(event_micros, gap_micros)).alias("_slot"))
        .agg(
            F.min(event_micros).alias("_start"),
            (F.max(event_micros) + gap_micros).alias("_end"),
            count("*").alias("_events"),
        )
    )
    window = Window.partitionBy(*keys).orderBy("_slot")
    return (
        buckets_df.withColumn("_after_pause", col("_start") > lag("_end").over(window))
        .withColumn("_session", count_if("_after_pause").over(window))
        .groupBy(*keys, "_session")
        .agg(
            timestamp_micros(F.min("_start")).alias("session_start"),
            timestamp_micros(F.max("_end")).alias("session_end"),
            F.sum("_events").alias("num_events"),
        )
        .drop("_session")
    )
