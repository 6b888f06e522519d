"""Tests that backfills split each bucket's snapshots across tasks without changing the output."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tallyhouse.jobs import activity, monthly, players
from tallyhouse.operators.periods import explode_periods
from tallyhouse.session import TASK_ROWS_SETTING, session_settings
from tallyhouse.sources.warehouse import BUCKETS_SETTING, Table
from tests.support import (
    assert_rows,
    march_datetime,
    list_parquet_files,
    day,
    is_sorted,
)

KEYS = range(40)
BUCKETS = 2
TASK_ROWS = 40


def max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture(autouse=True)
def small_tasks(spark):
    settings = {BUCKETS_SETTING: str(BUCKETS), TASK_ROWS_SETTING: str(TASK_ROWS)}
    with session_settings(spark, settings):
        yield


@pytest.fixture
def assert_shared_out(monkeypatch):
    """Return a check that write tasks were small and wrote one sorted file per bucket and snapshot."""
    max_partition_sizes = []
    original_draft = Table.draft

    def spy_draft(table, rows, period=(), buckets=None):
        max_partition_sizes.append(max_partition_rows(rows))
        return original_draft(table, rows, period, buckets)

    def assert_write_distribution(table):
        files = list_parquet_files(table.path)
        assert set(Counter(path.parent for path in files).values()) == {BUCKETS}
        assert all(is_sorted(path, *table.spec.buckets.columns) for path in files)
        assert max(max_partition_sizes) <= 2 * TASK_ROWS

    monkeypatch.setattr(Table, "draft", spy_draft)
    return assert_write_distribution


@pytest.fixture
def hits(raw):
    rows = [(user_id, march_datetime(n)) for user_id in KEYS for n in (1, 3, 3, 11)]
    return raw("web_events", "user_id event_time", rows)


@pytest.mark.parametrize("shares", [1, 3, 7])
def test_explode_periods_emits_each_period_once_across_splits(frame, shares):
    def explode_ranges(data_type, ranges):
        df = frame(f"k int, a {data_type}, b {data_type}", ranges)
        return explode_periods(df, "period", col("a"), col("b"), shares).drop("a", "b")

    int_periods_df = explode_ranges(
        "int", [(1, -2, 2), (2, 5, 5), (3, 5, 4), (4, None, 1)]
    )
    assert_rows(int_periods_df, [(1, n) for n in range(-2, 3)] + [(2, 5)])
    dates = [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 2)]
    assert_rows(
        explode_ranges("date", [(1, dates[0], dates[-1])]),
        [(1, value) for value in dates],
    )


def test_monthly_array_build_limits_task_size(raw):
    hits_df = raw(
        "web_events",
        "user_id event_time",
        [(user_id, march_datetime(1)) for user_id in range(1500)],
    )
    assert (
        max_partition_rows(monthly.build_user_hit_arrays(hits_df, day(1)))
        <= 2 * TASK_ROWS
    )


def test_monthly_array_backfill_limits_task_size(hits, warehouse, assert_shared_out):
    table = warehouse.table(monthly.MONTHLY_USER_HITS)
    monthly.backfill_user_hits(warehouse, hits, day(10))
    assert_shared_out(table)
    monthly.advance_user_hits(warehouse, hits, day(11))
    daily_counts = [1, None, 2, *[None] * 7, 1]
    expected = [
        (user_id, daily_counts[:n], day(1), day(1), day(n))
        for user_id in KEYS
        for n in range(1, 12)
    ]
    assert_rows(table.read(), expected)


def test_player_backfill_limits_task_size(raw, warehouse, assert_shared_out):
    rows = [(f"player {key}", season, 21.0) for key in KEYS for season in (2000, 2004)]
    seasons_df = raw("player_seasons", "player_name season pts", rows)
    table = warehouse.table(players.PLAYERS)
    players.backfill_players(warehouse, seasons_df, 2009)
    assert_shared_out(table)
    assert_rows(
        table.read(),
        players.PLAYER_DIMENSION.backfill(players.build_observations(seasons_df), 2009),
    )


def test_backfill_without_hits_writes_no_rows(hits, warehouse):
    monthly.backfill_user_hits(warehouse, hits, date(2023, 2, 1))
    assert_rows(warehouse.table(monthly.MONTHLY_USER_HITS).read(), [])


def test_growth_state_backfill_limits_task_size(hits, warehouse, assert_shared_out):
    table = warehouse.table(activity.GROWTH_ACCOUNTING)
    activity.backfill_growth(warehouse, hits, day(10))
    assert_shared_out(table)
    activity.advance_growth(warehouse, hits, day(11))
    states = ["New", "Churned", "Resurrected", "Churned", *["Stale"] * 6, "Resurrected"]
    expected = [
        (
            str(user_id),
            day(n),
            state,
            [day(active_day) for active_day in (1, 3, 11) if active_day <= n],
        )
        for user_id in KEYS
        for n, state in enumerate(states, start=1)
    ]
    stored_df = table.read().select(
        "user_id", "date", "daily_active_state", "dates_active"
    )
    assert_rows(stored_df, expected)
