"""Tests that page conversion scales its task count with the number of hits."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from tallyhouse.operators import funnels
from tallyhouse.session import TASK_ROWS_SETTING, session_settings
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import materialize
from tests.support import FORCE_SALTED_JOIN_SETTINGS, assert_rows, march_datetime

NUM_USERS = 1500
ROWS_PER_TASK = 100
JOIN_STRATEGY_CONFIGS = {
    "broadcast": {},
    "shuffled": {"spark.sql.autoBroadcastJoinThreshold": "-1"},
    "salted": FORCE_SALTED_JOIN_SETTINGS,
}
# Lower Spark's minimum partition sizes so that a few kilobytes are split like a large table.
SMALL_TASK_CONFIG = {
    TASK_ROWS_SETTING: str(ROWS_PER_TASK),
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


@pytest.fixture(params=JOIN_STRATEGY_CONFIGS)
def convert(request, spark, raw, monkeypatch):
    """Yield a helper that returns page conversion over duplicated hits and the max hits per task."""
    steps = [("/a", "10:00"), ("/goal", "11:00")]
    rows = [
        (user_id, url, march_datetime(1, hit_time))
        for user_id in range(NUM_USERS)
        for url, hit_time in steps
    ]
    rows += [(-1, None, march_datetime(1, f"09:{minute:02}")) for minute in range(30)]
    hits_df = raw("web_events", "user_id url event_time", rows)
    distinct_inputs = []
    original_distinct = type(hits_df).distinct

    def spy_distinct(df):
        distinct_inputs.append(df)
        return original_distinct(df)

    def run_conversion(include_exits):
        pages_df = funnels.compute_page_conversion(
            hits_df.union(hits_df), "/goal", include_exits
        )
        partition_sizes_df = distinct_inputs[-1].groupBy(spark_partition_id()).count()
        return pages_df, partition_sizes_df.agg(F.max("count")).first()[0]

    monkeypatch.setattr(type(hits_df), "distinct", spy_distinct)
    with session_settings(
        spark,
        JOIN_STRATEGY_CONFIGS[request.param] | {TASK_ROWS_SETTING: str(ROWS_PER_TASK)},
    ):
        yield run_conversion


def test_conversion_with_exits_limits_task_size(convert):
    pages_df, max_task_rows = convert(include_exits=True)
    assert_rows(
        pages_df, [("/a", NUM_USERS, 1.0), ("/goal", NUM_USERS, 0.0), (None, 30, 0.0)]
    )
    assert max_task_rows <= 2 * ROWS_PER_TASK


def test_conversion_excludes_anonymous_hits(raw):
    hits_df = raw("web_events", "url event_time", [("/a", march_datetime(1))])
    assert_rows(
        funnels.compute_page_conversion(hits_df, "/goal", include_exits=True), []
    )


def test_conversion_without_exits_limits_task_size(convert):
    pages_df, max_task_rows = convert(include_exits=False)
    assert_rows(pages_df, [("/a", NUM_USERS, 1.0), (None, 29, 0.0)])
    assert max_task_rows <= 2 * ROWS_PER_TASK


@pytest.fixture
def stored_hits(spark, raw, tmp_path):
    """Yield one hit per user on each of two days, read from one file with small row groups."""
    rows = [
        (user_id, "/a", march_datetime(day))
        for user_id in range(NUM_USERS)
        for day in (1, 2)
    ]
    hits_df = raw("web_events", "user_id url event_time", rows)
    pq.write_table(
        hits_df.toArrow(),
        tmp_path / "web_events.parquet",
        row_group_size=ROWS_PER_TASK // 2,
    )
    with session_settings(spark, SMALL_TASK_CONFIG):
        yield read_raw(spark, str(tmp_path), "web_events")


def test_conversion_limits_scan_task_size(stored_hits):
    partition_tagged_df = stored_hits.withColumn(
        "url", spark_partition_id().cast("string")
    )
    pages_df = funnels.compute_page_conversion(
        partition_tagged_df, "/goal", include_exits=True
    )
    partition_sizes = [page.num_hits for page in pages_df.collect()]
    assert sum(partition_sizes) == 2 * NUM_USERS
    assert max(partition_sizes) <= 2 * ROWS_PER_TASK


@pytest.mark.parametrize("partitions", ["4", "100"])
def test_conversion_limits_daily_aggregation_task_size(
    spark, stored_hits, monkeypatch, partitions
):
    materialized = {}

    def spy_materialize(df, label):
        return materialized.setdefault(label, materialize(df, label))

    monkeypatch.setattr(funnels, "materialize", spy_materialize)
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        settings_before = spark.conf.getAll
        funnels.compute_page_conversion(stored_hits, "/goal")
        assert spark.conf.getAll == settings_before
    rows_per_file = [
        count
        for _, count in materialized["day-ends"]
        .groupBy(input_file_name())
        .count()
        .collect()
    ]
    assert sum(rows_per_file) == 2 * NUM_USERS
    assert max(rows_per_file) <= 2 * ROWS_PER_TASK
