"""Tests for date lists, growth states, monthly arrays and the daily load."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tallyhouse.jobs import activity, daily, monthly, traffic
from tallyhouse.jobs.activity import GROWTH_ACCOUNTING, USER_LOADER
from tallyhouse.operators import growth
from tallyhouse.operators.daily_arrays import audit_array_lengths
from tallyhouse.sources.warehouse import MissingPartitionError, Warehouse
from tests.support import assert_rows, march_datetime, list_parquet_files, day


@pytest.fixture
def visits(raw):
    """Return a factory that builds a hits DataFrame from (user ID, day of March) pairs."""

    def build_hits(*user_days):
        rows = [
            (user_id, march_datetime(day_of_march), "host", 1)
            for user_id, day_of_march in user_days
        ]
        return raw("web_events", "user_id event_time host device_id", rows)

    return build_hits


def test_growth_states_track_churn_and_resurrection(visits, warehouse):
    activity.backfill_growth(warehouse, visits((1, 1), (1, 2), (1, 12)), day(12))
    states = warehouse.table(GROWTH_ACCOUNTING).read().orderBy("date").collect()
    assert [row.daily_active_state for row in states] == [
        *["New", "Retained", "Churned"],
        *["Stale"] * 8,
        "Resurrected",
    ]
    assert [row.weekly_active_state for row in states] == [
        "New",
        *["Retained"] * 8,
        *["Churned", "Stale", "Resurrected"],
    ]


def test_incremental_loads_after_backfill_match_full_rebuild(visits, warehouse):
    hits_df = visits((1, 1), (1, 2), (2, 2), (2, 4), (3, 4), (3, 4), (None, 3))
    activity.backfill_growth(warehouse, hits_df, day(2))
    for day_of_march in (3, 4, 4):
        activity.advance_growth(warehouse, hits_df, day(day_of_march))
    date_lists_df = USER_LOADER.snapshot(hits_df, day(4))
    stored_df = warehouse.table(GROWTH_ACCOUNTING).read()
    rebuilt_df = growth.compute_growth_states(
        growth.backfill_date_lists(date_lists_df, ["user_id"]), ["user_id"]
    )
    assert_rows(
        stored_df, rebuilt_df.withColumn("user_id", col("user_id").cast("string"))
    )
    assert_rows(
        growth.compute_retention_curve_from_states(stored_df),
        growth.compute_retention_curve(date_lists_df),
    )


def test_growth_report_includes_days_without_monthly_active_users(frame):
    date_lists_df = frame(
        "dates_active array<date>, date date", [([date(2023, 1, 1)], day(1))]
    )
    report = growth.compute_daily_growth(date_lists_df).orderBy("date").collect()
    assert [row.monthly_active for row in report] == [1] * 32 + [0] * 28
    assert [row.net_growth for row in report] == [1, -1] + [0] * 58


def test_catch_up_resumes_interrupted_run_and_skips_completed_steps(visits, warehouse):
    hits_df = visits((1, 1), (1, 3), (2, 2))
    daily.seed_user_tables(warehouse, hits_df, day(1))
    first_run = daily.catch_up_stepwise(
        warehouse, hits_df, daily.USER_STEPS, day(2), day(3)
    )
    assert [next(first_run) for _ in range(4)][-1] == (day(3), "users_cumulated")
    # Simulate a run killed during the next write, which leaves a _temporary directory.
    Path(warehouse.root, "user_datelist_int", f"date={day(3)}", "_temporary").mkdir(
        parents=True
    )
    committed_files = list_parquet_files(warehouse.root)

    assert daily.catch_up(warehouse, hits_df, daily.USER_STEPS, day(2), day(3)) == [
        (day(3), "user_datelist_int"),
        (day(3), "users_growth_accounting"),
    ]
    assert committed_files < list_parquet_files(warehouse.root)
    assert daily.catch_up(warehouse, hits_df, daily.USER_STEPS, day(2), day(3)) == []
    assert_rows(
        daily.build_user_summary(warehouse, day(3), day(3)),
        [
            (1, day(3), 2, 0xA0000000, "Resurrected"),
            (2, day(3), 1, 0x40000000, "Churned"),
        ],
    )


def test_catch_up_rejects_reversed_date_range(visits, warehouse):
    with pytest.raises(ValueError, match="before it begins"):
        daily.catch_up(warehouse, visits(), daily.USER_STEPS, day(3), day(2))


def test_reload_after_month_boundary_matches_fresh_seed(
    spark, raw, warehouse, tmp_path
):
    hits_df = raw(
        "web_events",
        "user_id event_time host device_id",
        [
            (1, datetime(2023, 2, 28), "a", 1),
            (2, march_datetime(1), "b", 1),
            (None, march_datetime(1), "a", 2),
        ],
    )
    devices_df = raw("devices", "device_id browser_type", [(1, "x"), (1, None)])
    daily.seed_all(warehouse, hits_df, devices_df, date(2023, 2, 28))
    steps = daily.build_all_steps(devices_df)
    with pytest.raises(MissingPartitionError):
        daily.reload_date_range(warehouse, hits_df, steps, day(2), day(2))
    daily.catch_up(warehouse, hits_df.filter("host = 'a'"), steps, day(1), day(1))
    daily.reload_date_range(warehouse, hits_df, steps, day(1), day(1))

    fresh_warehouse = Warehouse(spark, str(tmp_path / "fresh"))
    daily.seed_all(fresh_warehouse, hits_df, devices_df, day(1))
    for spec in (
        activity.USERS_CUMULATED,
        activity.USER_DEVICES_CUMULATED,
        activity.HOSTS_CUMULATED,
        activity.USER_DATELIST_INT,
        GROWTH_ACCOUNTING,
        monthly.MONTHLY_USER_HITS,
    ):
        assert_rows(
            warehouse.table(spec).read_partition(day(1)),
            fresh_warehouse.table(spec).read(),
        )
    for spec in (
        monthly.ARRAY_METRICS,
        monthly.HOST_ACTIVITY,
        traffic.VISITOR_SKETCHES,
    ):
        assert_rows(warehouse.table(spec).read(), fresh_warehouse.table(spec).read())


def test_hit_arrays_store_null_for_inactive_days(visits, warehouse):
    hits_df = visits((1, 3), (1, 3))
    for day_of_march in (1, 2, 3, 4):
        monthly.advance_user_hits(warehouse, hits_df, day(day_of_march))
    assert_rows(
        warehouse.table(monthly.MONTHLY_USER_HITS).read(),
        [
            (1, [None, None, 2], day(1), day(3), day(3)),
            (1, [None, None, 2, None], day(1), day(3), day(4)),
        ],
    )


def test_metric_merge_rewrites_only_target_partition(frame, warehouse):
    values_df = frame(
        "user_id bigint, event_date date, value double",
        [(1, date(2023, 2, 1), 7.0), (1, day(1), 1.0), (2, day(3), 2.0)],
    )
    monthly.seed_metric(warehouse, "hits", values_df, day(2))
    monthly.seed_metric(warehouse, "other", values_df, day(2))
    table = warehouse.table(monthly.ARRAY_METRICS)
    files_before = list_parquet_files(table.path)
    for _ in range(2):
        monthly.merge_metric(warehouse, "hits", values_df, day(3))

    replaced_files = files_before - list_parquet_files(table.path)
    rewritten_partitions = {
        str(path.parent.relative_to(table.path)) for path in replaced_files
    }
    assert rewritten_partitions == {"month_start=2023-03-01/metric_name=hits"}
    assert_rows(
        table.read_partition(day(1)).drop("month_start"),
        [
            (1, "hits", [1.0, 0.0, 0.0]),
            (2, "hits", [0.0, 0.0, 2.0]),
            (1, "other", [1.0, 0.0]),
        ],
    )


@pytest.mark.parametrize(
    ("seeded", "skipping"),
    [(day(28), day(31)), (date(2023, 2, 27), day(1)), (None, day(2))],
)
def test_merge_after_skipped_day_raises_instead_of_zero_filling(
    visits, warehouse, seeded, skipping
):
    hits_df = visits((1, 1), (1, 29), (1, 31))
    if seeded:
        monthly.seed_metric(warehouse, "hits", monthly.site_hits(hits_df), seeded)
        monthly.seed_host_activity(warehouse, hits_df, seeded)
    files_before = list_parquet_files(warehouse.root)
    with pytest.raises(MissingPartitionError, match="lacks the day"):
        monthly.merge_metric(warehouse, "hits", monthly.site_hits(hits_df), skipping)
    with pytest.raises(MissingPartitionError, match="lacks the day"):
        monthly.merge_host_activity(warehouse, hits_df, skipping)
    assert list_parquet_files(warehouse.root) == files_before


def test_correcting_earlier_day_keeps_arrays_aligned(frame):
    stored_df = frame(
        "user_id bigint, month_start date, metric_array array<bigint>",
        [(1, day(1), [1, 2, 3])],
    )
    late_arriving_df = frame(
        "user_id bigint, event_date date, metric_array bigint", [(2, day(2), 9)]
    )
    corrected_df = monthly.METRIC_ARRAYS.set_day(stored_df, late_arriving_df, day(2))
    assert_rows(corrected_df, [(1, day(1), [1, 0, 3]), (2, day(1), [0, 9, 0])])


def test_opening_day_totals_read_one_partition_and_zero_fill_short_arrays(
    spark, frame, warehouse
):
    frame(
        "month_start date, hit_array array<bigint>, date_partition string",
        [
            (day(1), [0, 1, 3], "2023-03-01"),
            (day(1), [1, 2, 3], "2023-03-01"),
            (date(2023, 4, 1), [], "2023-03-01"),
            (date(2023, 4, 1), [5], ""),
        ],
    ).createOrReplaceTempView("some_arrays")
    target_table = warehouse.table(monthly.MONTHLY_USER_HITS_SUMMARY)
    monthly.rebuild_opening_day_totals(
        spark, "some_arrays", target_table.register(), day(1)
    )
    assert_rows(target_table.read(), [(day(1), 1, 3, 6), (date(2023, 4, 1), 0, 0, 0)])


def test_length_audit_flags_months_with_inconsistent_lengths(frame):
    rows = [(1, [0]), (1, [5]), (2, [0]), (2, [0, 0]), (2, None)]
    arrays_df = frame("month int, a array<int>", rows)
    assert_rows(
        audit_array_lengths(arrays_df, "month", "a"),
        [(1, 1, 2, True), (2, 1, 1, False), (2, 2, 1, False), (2, None, 1, False)],
    )
