"""Tests that hits are joined to devices and partitioned by date in a single shuffle."""

from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    spark_partition_id,
    to_date,
)

from tallyhouse.jobs import event_files
from tallyhouse.operators.clustered_join import join_clustered
from tallyhouse.session import TASK_ROWS_SETTING, session_settings
from tallyhouse.sources import layout
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import checkpoint
from tests.support import FORCE_SALTED_JOIN_SETTINGS, assert_rows, get_shuffled_columns

TASK_ROWS = 100
JOIN_STRATEGY_SETTINGS = {
    "broadcast": {},
    "shuffled": {"spark.sql.autoBroadcastJoinThreshold": "-1"},
    "salted": FORCE_SALTED_JOIN_SETTINGS,
}


@pytest.fixture
def lookup(frame):
    rows = [
        (1, "a"),
        (1, "b"),
        (2, "c"),
        (2, "c"),
        (3, None),
        (-1, "unused"),
        (None, "e"),
    ]
    return frame("k bigint, name string", rows)


@pytest.fixture
def small_partitions(spark):
    with session_settings(spark, {TASK_ROWS_SETTING: str(TASK_ROWS)}):
        yield


@pytest.mark.parametrize("join", JOIN_STRATEGY_SETTINGS)
def test_clustered_join_matches_plain_left_join(
    spark, frame, lookup, small_partitions, join
):
    join_keys = [*range(150), *[1, None] * 40]
    df = frame(
        "day int, k bigint",
        [(1, 1), (2, 1), *((d, k) for d in (None, 3) for k in join_keys)],
    )
    with session_settings(spark, JOIN_STRATEGY_SETTINGS[join]):
        for left_df, right_df in [
            (df, lookup),
            (df.limit(0), lookup),
            (df, lookup.limit(0)),
        ]:
            joined_df = join_clustered(left_df, right_df, ["k"], col("day"))
            expected_df = left_df.join(right_df, "k", "left")
            assert joined_df.dtypes == expected_df.dtypes
            assert_rows(joined_df, expected_df)


@pytest.mark.parametrize(("day", "key"), [(5, 7), (None, None)])
def test_only_skewed_period_is_split_across_partitions(
    frame, lookup, as_if_large, small_partitions, day, key
):
    unskewed_rows = [(d, k) for d in (1, 2, 3, 4, 6, 7) for k in range(30)]
    df = frame("day int, k bigint", unskewed_rows + [(day, key)] * 8 * TASK_ROWS)
    with_id_df = df.withColumn("n", monotonically_increasing_id())
    joined_df = join_clustered(with_id_df, lookup, ["k"], col("day"))
    day_partitions = joined_df.select("day", spark_partition_id()).collect()
    assert (
        max(Counter(partition_id for _, partition_id in day_partitions).values())
        <= 3 * TASK_ROWS
    )
    assert {
        d
        for d, count in Counter(d for d, _ in set(day_partitions)).items()
        if count > 1
    } == {day}


def test_layout_comparison_shuffles_hits_once(
    spark, data_dir, warehouse, as_if_large, monkeypatch
):
    shuffled_columns = []

    def spy_checkpoint(df):
        shuffled_columns.extend(get_shuffled_columns(df))
        return checkpoint(df)

    monkeypatch.setattr(layout, "checkpoint", spy_checkpoint)
    hits_df, devices_df = (
        read_raw(spark, str(data_dir), name) for name in ("web_events", "devices")
    )
    event_files.compare_event_layouts(warehouse, hits_df, devices_df)
    assert sum("url" in columns for columns in shuffled_columns) == 1

    dated_hits_df = hits_df.withColumn("event_date", to_date("event_time"))
    for name in ("sorted", "unsorted"):
        stored_df = spark.read.parquet(f"{warehouse.root}/events_{name}")
        assert_rows(stored_df, dated_hits_df.join(devices_df, "device_id", "left"))
