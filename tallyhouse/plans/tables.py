"""Plans for raw table audits, event file layouts and hit rollups."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import audits, event_files, marts, profiles, rollups
from tallyhouse.jobs.hits import ONE_DAY
from tallyhouse.plans.parameters import LAST_DAY
from tallyhouse.sources.layout import get_partition_stats
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.versions import VersionedTable
from tallyhouse.sources.warehouse import Warehouse


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that violate a unique key, not-null or allowed-value constraint."""
    return audits.count_constraint_violations(partial(read_raw, spark, data_dir))


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the foreign keys in fact tables that have no matching dimension row."""
    return audits.find_orphaned_keys(partial(read_raw, spark, data_dir))


def events_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all hits globally sorted by date and host, and report each group's row range."""
    path = f"{create_scratch_folder(spark, 'export')}/hits"
    return event_files.export_sorted(read_raw(spark, data_dir, "web_events"), path)


def events_layout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched hits to sorted and unsorted tables, and compare their data files."""
    hits_df = read_raw(spark, data_dir, "web_events")
    devices_df = read_raw(spark, data_dir, "devices")
    return event_files.compare_event_layouts(
        Warehouse.scratch(spark), hits_df, devices_df
    )


def events_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events table and report row, file and byte counts per year partition."""
    hits_df = read_raw(spark, data_dir, "web_events")
    devices_df = read_raw(spark, data_dir, "devices")
    warehouse = Warehouse.scratch(spark)
    event_files.write_events(warehouse, hits_df, devices_df)
    return get_partition_stats(warehouse.table(event_files.EVENTS))


def warehouse_load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load match, event and dashboard tables once; compute control totals twice from storage."""
    warehouse = Warehouse.scratch(spark)
    marts.load_marts(warehouse, partial(read_raw, spark, data_dir))
    marts.control_totals(warehouse).write.format("noop").mode("append").save()
    return marts.control_totals(Warehouse(spark, warehouse.root))


def visitor_profile_upsert(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Upsert two days of visitor profiles, then replay the last day to demonstrate idempotency."""
    hits_df = read_raw(spark, data_dir, "web_events")
    warehouse = Warehouse.scratch(spark)
    profiles.seed_profiles(warehouse, hits_df, day - 2 * ONE_DAY)
    for batch_date in (day - ONE_DAY, day, day):
        profiles.merge_profiles(warehouse, hits_df, batch_date)
    return VersionedTable(warehouse, profiles.VISITOR_PROFILES).read()


def user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the user-device aggregate to hit counts and a device list per user."""
    return rollups.aggregate_by_user(_aggregate_user_device_hits(spark, data_dir))


def device_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users seen on each known device."""
    return rollups.aggregate_by_device(
        _aggregate_user_device_hits(spark, data_dir),
        read_raw(spark, data_dir, "devices"),
    )


def device_user_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each device's users, 100 per page, to bound the row size for popular devices."""
    devices_df = read_raw(spark, data_dir, "devices")
    return rollups.paginate_device_users(
        _aggregate_user_device_hits(spark, data_dir), devices_df, page_size=100
    )


def _aggregate_user_device_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.aggregate_by_user_and_device(read_raw(spark, data_dir, "web_events"))
