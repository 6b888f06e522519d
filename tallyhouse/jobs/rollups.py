"""Hits aggregated by user and device, and the rollups built on that aggregate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    size,
    sort_array,
)

from tallyhouse.functions.conditions import all_not_null
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.sequences import compute_running_totals
from tallyhouse.sources.csv_files import read_csv_inferred
from tallyhouse.sources.warehouse import TableSpec, Warehouse

SALT_BUCKETS_PER_DEVICE = 256

STAGED_AGGREGATE = TableSpec(
    "events_aggregated_staging",
    "user_id bigint, device_id bigint, event_counts bigint, host_array array<string>, ds string",
    key=("user_id", "device_id", "ds"),
    partition_by=("ds",),
)


def aggregate_by_user_and_device(hits: DataFrame) -> DataFrame:
    """Count hits and collect distinct hosts per user and device.

    Rows with a null user are dropped. A null device is treated as a single device.
    """
    return (
        hits.filter(all_not_null("user_id"))
        .groupBy("user_id", "device_id", "host")
        .count()
        .groupBy("user_id", "device_id")
        .agg(
            F.sum("count").alias("event_counts"),
            sort_array(collect_list("host")).alias("host_array"),
        )
    )


def stage_aggregate(warehouse: Warehouse, hits_path: str, ds: str) -> None:
    """Aggregate hits from CSV files and write the result to the staging partition ``ds``."""
    hits = read_csv_inferred(
        warehouse.spark, hits_path, text_columns=("host", "url", "referrer")
    )
    warehouse.table(STAGED_AGGREGATE).replace_partition(
        ds, aggregate_by_user_and_device(hits)
    )


def aggregate_by_user(user_device_hits: DataFrame) -> DataFrame:
    """Return each user's total hits, maximum hits on one device, and sorted device IDs."""
    return user_device_hits.groupBy("user_id").agg(
        F.sum("event_counts").alias("total_hits"),
        F.max("event_counts").alias("max_device_hits"),
        sort_array(collect_list("device_id")).alias("devices"),
    )


def aggregate_by_device(user_device_hits: DataFrame, devices: DataFrame) -> DataFrame:
    """Collect the sorted user IDs for each device in ``devices`` into a single row.

    The aggregation is salted to handle skew: many tasks build partial arrays for a hot device, and
    the final task only merges them, at eight bytes per user. Spark limits a row to 2 GB, so if a
    device can have hundreds of millions of users, use ``paginate_device_users`` to bound row size.
    """
    users = (
        user_device_hits.filter(all_not_null("device_id"))
        .groupBy("device_id", pmod(F.hash("user_id"), SALT_BUCKETS_PER_DEVICE))
        .agg(collect_list("user_id").alias("pack"))
        .groupBy("device_id")
        .agg(sort_array(flatten(collect_list("pack"))).alias("users"))
        .withColumn("num_users", size("users").cast("long"))
    )
    return _get_device_types(devices).join(users, "device_id")


def paginate_device_users(
    user_device_hits: DataFrame, devices: DataFrame, page_size: int
) -> DataFrame:
    """Split the sorted users of each device in ``devices`` into numbered pages of ``page_size``.

    No task holds more than one page of a device's users at a time.
    """
    numbered = compute_running_totals(
        user_device_hits.filter(all_not_null("device_id")),
        ["device_id"],
        ["user_id"],
        {"position": lit(1)},
    )
    page = ceil(col("position") / page_size).alias("page")
    pages = numbered.groupBy("device_id", page).agg(
        sort_array(collect_list("user_id")).alias("users")
    )
    return join_lookup(pages, _get_device_types(devices), ["device_id"]).select(
        "device_id", "device_type", "page", "users"
    )


def _get_device_types(devices: DataFrame) -> DataFrame:
    return devices.select("device_id", "device_type").distinct()
