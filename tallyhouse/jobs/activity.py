"""Daily activity snapshots: date lists, bitmasks and growth accounting states."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    map_from_entries,
    sort_array,
    struct,
    to_date,
    transform_values,
)

from tallyhouse.functions.bitmasks import dates_to_bitmask
from tallyhouse.jobs.hits import ONE_DAY, with_event_date
from tallyhouse.operators.datelists import DateLists
from tallyhouse.operators.growth import backfill_date_lists, compute_growth_states
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.warehouse import Buckets, TableSpec, Warehouse

USERS_CUMULATED = TableSpec(
    "users_cumulated",
    "user_id bigint, dates_active array<date>, date date",
    key=("user_id", "date"),
    partition_by=("date",),
    buckets=Buckets(("user_id",)),
)
USER_DEVICES_CUMULATED = TableSpec(
    "user_devices_cumulated",
    "user_id bigint, browser_type string, device_activity_datelist array<date>, date date",
    key=("user_id", "browser_type", "date"),
    partition_by=("date",),
    buckets=Buckets(("user_id", "browser_type")),
)
HOSTS_CUMULATED = TableSpec(
    "hosts_cumulated",
    "host string, host_activity_datelist array<date>, date date",
    key=("host", "date"),
    partition_by=("date",),
    buckets=Buckets(("host",)),
)
USER_DATELIST_INT = TableSpec(
    "user_datelist_int",
    "user_id bigint, datelist_int bigint, date date",
    key=("user_id", "date"),
    partition_by=("date",),
)
GROWTH_ACCOUNTING = TableSpec(
    "users_growth_accounting",
    """user_id string, first_active_date date, last_active_date date, daily_active_state string,
    weekly_active_state string, dates_active array<date>, date date""",
    key=("user_id", "date"),
    partition_by=("date",),
    buckets=Buckets(("user_id",)),
)

USER_DATE_LISTS = DateLists(("user_id",))
BROWSER_DATE_LISTS = DateLists(("user_id", "browser_type"), "device_activity_datelist")
HOST_DATE_LISTS = DateLists(("host",), "host_activity_datelist")


@dataclass(frozen=True)
class DateListLoader:
    """Loader for a cumulative date list table. ``activity`` maps raw hits to activity records."""

    table: TableSpec
    lists: DateLists
    activity: Callable[[DataFrame], DataFrame]

    def snapshot(self, hits: DataFrame, day: date) -> DataFrame:
        """Compute the date lists as of ``day`` from the full hit history."""
        return self.lists.snapshot(self.activity(hits), day)

    def seed(self, warehouse: Warehouse, hits: DataFrame, day: date) -> None:
        """Write the snapshot for ``day`` from the full hit history."""
        warehouse.table(self.table).replace_partition(day, self.snapshot(hits, day))

    def advance(self, warehouse: Warehouse, hits: DataFrame, day: date) -> None:
        """Incrementally load the snapshot for ``day``."""
        activity = self.activity(hits.filter(to_date("event_time") == day))
        warehouse.table(self.table).advance(
            day - ONE_DAY,
            day,
            lambda previous: self.lists.advance(previous, activity, day),
        )


USER_LOADER = DateListLoader(
    USERS_CUMULATED, USER_DATE_LISTS, lambda hits: with_event_date(hits, "user_id")
)
HOST_LOADER = DateListLoader(
    HOSTS_CUMULATED, HOST_DATE_LISTS, lambda hits: with_event_date(hits, "host")
)


def build_user_browser_loader(devices: DataFrame) -> DateListLoader:
    """Build the user-browser loader. A hit counts toward every browser listed for its device."""
    browsers = devices.select("device_id", "browser_type").fillna("unknown").distinct()

    def extract_activity(hits: DataFrame) -> DataFrame:
        visits = with_event_date(hits, "user_id", "device_id").select(
            "user_id", "device_id", "event_date"
        )
        return join_lookup(visits, browsers, ["device_id"])

    return DateListLoader(USER_DEVICES_CUMULATED, BROWSER_DATE_LISTS, extract_activity)


def build_browser_maps(snapshot: DataFrame) -> DataFrame:
    """Aggregate a user-browser snapshot to one row per user, with maps keyed by browser."""
    dates_col = BROWSER_DATE_LISTS.dates
    dates_by_browser = map_from_entries(
        sort_array(collect_list(struct("browser_type", dates_col)))
    )
    masks = transform_values(
        dates_col, lambda _, dates: dates_to_bitmask(dates, col("date"))
    )
    return (
        snapshot.groupBy("user_id", "date")
        .agg(dates_by_browser.alias(dates_col))
        .select("user_id", dates_col, masks.alias("datelist_int"), "date")
    )


def load_bitmasks(warehouse: Warehouse, day: date) -> None:
    """Write user activity bitmasks for ``day`` from that day's stored date lists."""
    date_lists = warehouse.table(USERS_CUMULATED).read_partition(day)
    warehouse.table(USER_DATELIST_INT).replace_partition(
        day, USER_DATE_LISTS.bitmasks(date_lists)
    )


def write_growth_states(warehouse: Warehouse, date_lists: DataFrame, day: date) -> None:
    """Write growth states for ``day`` from that day's user date lists."""
    states = compute_growth_states(date_lists, ["user_id"])
    warehouse.table(GROWTH_ACCOUNTING).replace_partition(day, states)


def advance_growth(warehouse: Warehouse, hits: DataFrame, day: date) -> None:
    """Incrementally load growth states for ``day`` using the table's own date lists."""
    activity = USER_LOADER.activity(hits).withColumn(
        "user_id", col("user_id").cast("string")
    )
    warehouse.table(GROWTH_ACCOUNTING).advance(
        day - ONE_DAY,
        day,
        lambda previous: compute_growth_states(
            USER_DATE_LISTS.advance(previous, activity, day), ["user_id"]
        ),
    )


def backfill_growth(warehouse: Warehouse, hits: DataFrame, last_day: date) -> None:
    """Backfill growth states for every day through ``last_day``."""

    def build_snapshots(date_lists: DataFrame, num_splits: int) -> DataFrame:
        return compute_growth_states(
            backfill_date_lists(date_lists, ["user_id"], num_splits), ["user_id"]
        )

    warehouse.table(GROWTH_ACCOUNTING).backfill_snapshots(
        USER_LOADER.snapshot(hits, last_day), build_snapshots
    )
