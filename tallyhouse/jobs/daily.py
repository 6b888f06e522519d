"""Daily load of the tables built from web hits, run in dependency order."""

from collections.abc import Callable, Iterator, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, to_date

from tallyhouse.jobs import activity, monthly, traffic
from tallyhouse.jobs.activity import (
    GROWTH_ACCOUNTING,
    USER_DATELIST_INT,
    USER_LOADER,
    USERS_CUMULATED,
)
from tallyhouse.jobs.hits import ONE_DAY
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import TableSpec, Warehouse

# Daily steps in execution order, each keyed by the table whose daily partition it writes last.
Steps = Mapping[TableSpec, Callable[[Warehouse, DataFrame, date], None]]

USER_STEPS: Steps = {
    USERS_CUMULATED: USER_LOADER.advance,
    USER_DATELIST_INT: lambda warehouse, _, day: activity.load_bitmasks(warehouse, day),
    GROWTH_ACCOUNTING: activity.advance_growth,
}


def build_all_steps(devices: DataFrame) -> Steps:
    """Return ``USER_STEPS`` followed by the steps for all other tables built from hits."""
    return {
        **USER_STEPS,
        activity.USER_DEVICES_CUMULATED: activity.build_user_browser_loader(
            devices
        ).advance,
        activity.HOSTS_CUMULATED: activity.HOST_LOADER.advance,
        monthly.MONTHLY_USER_HITS: _advance_monthly_tables,
    }


def seed_user_tables(warehouse: Warehouse, hits: DataFrame, day: date) -> None:
    """Initialize the ``USER_STEPS`` tables as of ``day`` from all hits up to that date."""
    USER_LOADER.seed(warehouse, hits, day)
    activity.load_bitmasks(warehouse, day)
    activity.write_growth_states(
        warehouse, warehouse.table(USERS_CUMULATED).read_partition(day), day
    )


def seed_all(
    warehouse: Warehouse, hits: DataFrame, devices: DataFrame, day: date
) -> None:
    """Initialize the ``build_all_steps`` tables as of ``day`` from all hits up to that date."""
    hits_to_date = hits.filter(to_date("event_time") <= day)
    run_concurrently(
        warehouse.spark,
        partial(seed_user_tables, warehouse, hits_to_date, day),
        partial(
            activity.build_user_browser_loader(devices).seed,
            warehouse,
            hits_to_date,
            day,
        ),
        partial(activity.HOST_LOADER.seed, warehouse, hits_to_date, day),
        partial(monthly.seed_user_hits, warehouse, hits_to_date, day),
        partial(
            monthly.seed_metric,
            warehouse,
            monthly.SITE_HITS,
            monthly.site_hits(hits_to_date),
            day,
        ),
        partial(monthly.seed_host_activity, warehouse, hits_to_date, day),
        partial(traffic.store_visitor_sketches, warehouse, hits_to_date),
    )


def catch_up(
    warehouse: Warehouse,
    hits: DataFrame,
    steps: Steps,
    start_date: date,
    end_date: date,
) -> list[tuple[date, str]]:
    """Backfill incomplete steps in a date range and return the date and table name of each."""
    return list(catch_up_stepwise(warehouse, hits, steps, start_date, end_date))


def catch_up_stepwise(
    warehouse: Warehouse,
    hits: DataFrame,
    steps: Steps,
    start_date: date,
    end_date: date,
) -> Iterator[tuple[date, str]]:
    """Backfill like ``catch_up``, yielding the date and table name after each step.

    Completed partitions are the only record of progress. A run can be interrupted at any point,
    and the next run resumes from the first missing partition.
    """
    for day in _days(start_date, end_date):
        for spec, step in steps.items():
            if not warehouse.table(spec).has_partition(day):
                step(warehouse, hits, day)
                yield day, spec.name


def reload_date_range(
    warehouse: Warehouse,
    hits: DataFrame,
    steps: Steps,
    start_date: date,
    end_date: date,
) -> None:
    """Run every step in a date range, even completed ones, e.g. to load late-arriving hits."""
    for day in _days(start_date, end_date):
        for step in steps.values():
            step(warehouse, hits, day)


def build_user_summary(
    warehouse: Warehouse, start_date: date, end_date: date
) -> DataFrame:
    """Join the three user tables into active days, bitmask and daily state per user and date."""
    date_lists, bitmasks, states = (
        warehouse.table(spec).read().filter(col("date").between(start_date, end_date))
        for spec in (USERS_CUMULATED, USER_DATELIST_INT, GROWTH_ACCOUNTING)
    )
    join_keys = ["user_id", "date"]
    return (
        date_lists.select(*join_keys, size("dates_active").alias("days_active"))
        .join(bitmasks, join_keys)
        .join(
            states.select(col("user_id").cast("long"), "date", "daily_active_state"),
            join_keys,
        )
    )


def _advance_monthly_tables(warehouse: Warehouse, hits: DataFrame, day: date) -> None:
    # These merges create no daily partition, so run them before the write that marks completion.
    daily_hits = hits.filter(to_date("event_time") == day)
    run_concurrently(
        warehouse.spark,
        partial(
            monthly.merge_metric,
            warehouse,
            monthly.SITE_HITS,
            monthly.site_hits(daily_hits),
            day,
        ),
        partial(monthly.merge_host_activity, warehouse, daily_hits, day),
        partial(traffic.store_visitor_sketches, warehouse, daily_hits),
    )
    monthly.advance_user_hits(warehouse, daily_hits, day)


def _days(start_date: date, end_date: date) -> list[date]:
    if start_date > end_date:
        raise ValueError(
            f"the range of days ends on {end_date}, before it begins on {start_date}"
        )
    return [
        start_date + offset * ONE_DAY
        for offset in range((end_date - start_date).days + 1)
    ]
