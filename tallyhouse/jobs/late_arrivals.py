"""Daily hit counts per host that handle late-arriving and duplicate messages.

A ledger records the SHA-256 digest of every payload in each load. A hit is attributed to the
earliest load containing its digest. Identical payloads have the same event date, so a load only
needs to read and recompute the affected date partitions.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sha2, to_date, unhex

from tallyhouse.functions.times import utc_clock_time
from tallyhouse.jobs.feed import timed_hits
from tallyhouse.sources.warehouse import TableSpec, Warehouse, build_partition_filter

LEDGER = TableSpec(
    "hit_ledger",
    "digest binary, host string, load_date date, event_date date",
    partition_by=("load_date", "event_date"),
)
DAILY_HOST_HITS = TableSpec(
    "daily_host_hits",
    "host string, event_date date, num_hits bigint, late_hits bigint, last_changed_on date",
    key=("host", "event_date"),
    partition_by=("event_date",),
)


def merge_all_arrivals(warehouse: Warehouse, messages: DataFrame) -> None:
    """Merge the messages for each arrival date in chronological order."""
    arrival_dates = messages.select(to_date("received_at")).distinct().collect()
    for (day,) in sorted(arrival_dates):
        merge_arrivals(warehouse, messages, day)


def merge_arrivals(warehouse: Warehouse, messages: DataFrame, day: date) -> None:
    """Merge the messages received on ``day``. Loads are idempotent and can run in any order."""
    incoming_hits = timed_hits(messages.filter(to_date("received_at") == day)).select(
        unhex(sha2("payload", 256)).alias("digest"),
        "host",
        to_date(utc_clock_time(col("event_time"))).alias("event_date"),
    )
    ledger = warehouse.table(LEDGER)
    ledger.replace_partition(day, incoming_hits)
    partition_filter = build_partition_filter(ledger.read_partition(day), "event_date")
    warehouse.table(DAILY_HOST_HITS).replace_partitions(
        _count_hits(ledger.read().filter(partition_filter))
    )


def _count_hits(ledger: DataFrame) -> DataFrame:
    return (
        ledger.groupBy(*DAILY_HOST_HITS.key, "digest")
        .agg(F.min("load_date").alias("first_load"))
        .groupBy(*DAILY_HOST_HITS.key)
        .agg(
            count("*").alias("num_hits"),
            count_if(col("first_load") > col("event_date")).alias("late_hits"),
            F.max("first_load").alias("last_changed_on"),
        )
    )
