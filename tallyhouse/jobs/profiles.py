"""Visitor profiles: first-visit and last-visit attributes for each user."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tallyhouse.jobs.hits import with_event_date
from tallyhouse.sources.versions import VersionedTable
from tallyhouse.sources.warehouse import Buckets, TableSpec, Warehouse

FIRST_VISIT_COLUMNS = ("first_seen", "first_referrer")
LAST_VISIT_COLUMNS = ("last_seen", "last_url", "last_device_id")

VISITOR_PROFILES = TableSpec(
    "visitor_profiles",
    """user_id bigint, first_seen timestamp_ntz, first_referrer string, last_seen timestamp_ntz,
    last_url string, last_device_id bigint""",
    key=("user_id",),
    buckets=Buckets(("user_id",)),
)


def build_profiles(hits: DataFrame) -> DataFrame:
    """Build one row per user from their first and last hits, breaking ties by greatest value."""
    event_time = col("event_time")
    reverse_time_key = lit("1970-01-01").cast("timestamp_ntz") - event_time
    first_last_hits = hits.groupBy("user_id").agg(
        F.max(struct(reverse_time_key, event_time, "referrer")).alias("first"),
        F.max(struct(event_time, "url", "device_id")).alias("last"),
    )
    visits = first_last_hits.select(
        "user_id", "first.event_time", "first.referrer", "last.*"
    )
    return visits.toDF("user_id", *FIRST_VISIT_COLUMNS, *LAST_VISIT_COLUMNS)


def seed_profiles(warehouse: Warehouse, hits: DataFrame, last_day: date) -> None:
    """Overwrite the profiles table using all hits through ``last_day``."""
    hits_to_date = with_event_date(hits, "user_id").filter(
        col("event_date") <= last_day
    )
    VersionedTable(warehouse, VISITOR_PROFILES).replace(build_profiles(hits_to_date))


def merge_profiles(warehouse: Warehouse, hits: DataFrame, day: date) -> None:
    """Upsert profiles for ``day``, updating only the last-visit columns of existing users.

    Days must be merged in chronological order.
    """
    day_hits = with_event_date(hits, "user_id").filter(col("event_date") == day)
    VersionedTable(warehouse, VISITOR_PROFILES).upsert(
        build_profiles(day_hits), columns=LAST_VISIT_COLUMNS
    )
