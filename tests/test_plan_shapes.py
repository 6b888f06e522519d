"""Tests for physical plan properties that determine how jobs scale to large tables."""

import re

import pytest

from tallyhouse.jobs import monthly
from tallyhouse.jobs.activity import USER_DATE_LISTS, USER_LOADER, USERS_CUMULATED
from tallyhouse.plans.registry import PLANS
from tallyhouse.session import session_settings
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import BUCKETS_SETTING, Table
from tests.support import day, get_physical_plan


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def test_daily_load_pushes_down_date_filter_and_prunes_columns(
    spark, sample_dir, frame
):
    activity_df = USER_LOADER.activity(read_raw(spark, str(sample_dir), "web_events"))
    previous_df = frame(USERS_CUMULATED.columns, [(1, [day(30)], day(30))])
    plan = get_physical_plan(USER_DATE_LISTS.advance(previous_df, activity_df, day(31)))
    assert "GreaterThanOrEqual(event_time,2023-03-31T00:00)" in plan
    assert "LessThan(event_time,2023-04-01T00:00)" in plan
    assert "ReadSchema: struct<user_id:bigint,event_time:timestamp_ntz>" in plan


def test_date_filter_is_pushed_down_through_daily_aggregation(spark, sample_dir, frame):
    totals_df = monthly.site_hits(read_raw(spark, str(sample_dir), "web_events"))
    stored_df = frame(monthly.ARRAY_METRICS.columns, [(1, day(1), "site_hits", [1.0])])
    merged_df = monthly.METRIC_ARRAYS.set_day(
        stored_df, totals_df.withColumnRenamed("value", "metric_array"), day(2)
    )
    assert "GreaterThanOrEqual(event_time,2023-03-02T00:00)" in get_physical_plan(
        merged_df
    )


@pytest.fixture
def last_write(spark, sample_dir, monkeypatch):
    """Provide a helper that runs a plan and returns the physical plan of its last bucketed write."""
    writes, original_draft = [], Table.draft

    def record_write(table, rows, period=(), buckets=None):
        writes.append((rows._jdf.queryExecution().executedPlan(), buckets))
        return original_draft(table, rows, period, buckets)

    def run_plan(name, buckets):
        with session_settings(spark, {BUCKETS_SETTING: str(buckets)}):
            PLANS[name](spark, str(sample_dir.with_name("sf0.001")))
        assert writes[-1][1] == buckets
        return writes[-1][0].initialPlan()

    monkeypatch.setattr(Table, "draft", record_write)
    return run_plan


def count_downstream_shuffles(plan, marker: str, num_shuffles: int = 0) -> list[int]:
    """Return the downstream shuffle count for each operator whose text contains ``marker``."""
    counts = [num_shuffles] if marker in plan.simpleString(100) else []
    num_shuffles += plan.nodeName() == "Exchange"
    children = (plan.children().apply(n) for n in range(plan.children().size()))
    return counts + [
        n
        for child in children
        for n in count_downstream_shuffles(child, marker, num_shuffles)
    ]


@pytest.mark.parametrize(
    ("name", "buckets"),
    [
        ("users_cumulated_step", 2),
        ("users_cumulated_step", 7),
        ("user_devices_cumulated_step", 2),
        ("growth_accounting_step", 2),
        ("monthly_user_site_hits_step", 2),
        ("array_metrics_upsert", 2),
        ("players_cumulative_step", 2),
        ("actors_scd_incremental", 2),
    ],
)
def test_incremental_load_does_not_shuffle_stored_snapshot(last_write, name, buckets):
    assert set(
        count_downstream_shuffles(last_write(name, buckets), "spark_catalog.tallyhouse")
    ) == {0}


@pytest.mark.parametrize(
    "name",
    [
        "growth_accounting_backfill",
        "players_cumulative_backfill",
        "monthly_hits_position_sums",
    ],
)
def test_backfill_does_not_shuffle_exploded_rows(last_write, name):
    assert set(count_downstream_shuffles(last_write(name, 2), "Generate")) == {0}


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("game_details_dedup", 1),
        ("experiment_assignment", 1),
        ("player_state_changes", 2),
        ("player_attribute_scd", 2),
        ("user_activity_metrics", 2),
        ("referrer_channels", 2),
        ("host_trend_smoothing", 2),
        ("channel_signup_funnel", 3),
        ("experiment_metrics", 3),
    ],
)
def test_reports_scan_once_and_aggregate_before_shuffling(
    spark, sample_dir, name, shuffles
):
    plan = get_physical_plan(PLANS[name](spark, str(sample_dir)))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == shuffles
    assert "Aggregate" in plan.rsplit("Exchange", 1)[1]
    assert not re.search("Join|Python|SinglePartition", plan)
