"""Tests for sketches against exact results, and models against held-out weeks and baselines."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tallyhouse.jobs import traffic
from tallyhouse.operators.activity_models import (
    predict_return_probability,
    cluster_activity_patterns,
)
from tallyhouse.plans import activity as activity_plans
from tallyhouse.plans import traffic as traffic_plans
from tests.support import assert_rows, march_datetime, connect_duckdb, day

USER_DAYS_SQL = """
    SELECT host, user_id, event_time::DATE AS day, count(*) AS hits FROM web_events
    WHERE host IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""
DATE_LIST_SCHEMA = "user_id bigint, dates_active array<date>"


def compute_roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    margins = np.subtract.outer(scores[labels], scores[~labels])
    return np.mean(margins > 0) + np.mean(margins == 0) / 2


def compute_within_cluster_sse(features: np.ndarray, labels: np.ndarray) -> float:
    clusters = (features[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def test_visitor_estimates_are_close_to_exact_counts(spark, data_dir):
    estimates = traffic_plans.rolling_unique_visitors_approx(
        spark, str(data_dir)
    ).collect()
    exact_rel = connect_duckdb(data_dir).sql(f"""
        WITH user_days AS ({USER_DAYS_SQL})
        SELECT host, d.day, sum(hits) FILTER (u.day = d.day),
               count(DISTINCT user_id) FILTER (d.day - u.day < 1),
               count(DISTINCT user_id) FILTER (d.day - u.day < 7),
               count(DISTINCT user_id) FILTER (d.day - u.day < 32)
        FROM (SELECT DISTINCT host, day FROM user_days) d JOIN user_days u USING (host)
        WHERE u.day <= d.day GROUP BY host, d.day""")
    for actual, expected in zip(
        sorted(estimates), sorted(exact_rel.fetchall()), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_high_cardinality_sketches_are_compact_and_mergeable(spark, warehouse):
    hits_df = spark.range(400_000).select(
        lit("host").alias("host"),
        (col("id") % 300_000).alias("user_id"),
        when(col("id") < 200_000, day(1)).otherwise(day(8)).alias("event_time"),
    )
    traffic.store_visitor_sketches(warehouse, hits_df)
    last_day_row = (
        traffic.estimate_rolling_visitors(warehouse)
        .filter(col("event_date") == day(8))
        .first()
    )
    assert last_day_row[3:] == pytest.approx((200_000, 200_000, 300_000), rel=0.03)
    sketch_rows = warehouse.table(traffic.VISITOR_SKETCHES).read().collect()
    assert max(len(row.visitors) for row in sketch_rows) < 17_000


def test_approx_percentiles_are_within_rank_error_tolerance(spark, data_dir):
    estimates = traffic_plans.hits_per_visitor_percentiles_approx(
        spark, str(data_dir)
    ).collect()
    exact_rel = connect_duckdb(data_dir).sql(
        f"SELECT host, list(hits) FROM ({USER_DAYS_SQL}) GROUP BY host"
    )
    values_by_host = {host: np.array(values) for host, values in exact_rel.fetchall()}
    assert len(estimates) == len(values_by_host)
    for row in estimates:
        values = values_by_host[row.host]
        assert (row.num_user_days, row.max_hits) == (len(values), values.max())
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in values
            assert np.mean(values <= estimate) >= quantile - 0.005
            assert np.mean(values < estimate) <= quantile + 0.005


def test_outlier_user_affects_max_but_not_median(raw):
    rows = [(user_id, "h", march_datetime(1)) for user_id in range(19)] + [
        (99, "h", march_datetime(1))
    ] * 500
    rows += [
        (None, "h", march_datetime(1)),
        (1, None, march_datetime(1)),
        (1, "h", None),
    ]
    summary_df = traffic.compute_daily_hit_percentiles(
        raw("web_events", "user_id host event_time", rows)
    )
    assert_rows(summary_df, [("h", 20, 1, 1, 500, 500)])


def test_forecast_is_competitive_with_baselines_on_holdout_week(spark, sample_dir):
    forecast_df = activity_plans.user_return_prediction(spark, str(sample_dir)).orderBy(
        "user_id"
    )
    user_ids, probabilities, returned = map(np.array, zip(*forecast_df.collect()))
    ground_truth_rel = connect_duckdb(sample_dir).sql(
        """
        SELECT user_id, max(ahead) FILTER (ahead <= 0) AS recency, bool_or(ahead BETWEEN 1 AND 7)
        FROM (SELECT user_id, event_time::DATE - DATE '2023-03-24' AS ahead FROM web_events)
        WHERE user_id IS NOT NULL GROUP BY user_id HAVING recency IS NOT NULL ORDER BY user_id"""
    )
    expected_user_ids, recency, labels = map(
        np.array, zip(*ground_truth_rel.fetchall())
    )
    assert list(user_ids) == list(expected_user_ids)
    assert list(returned) == list(labels)
    assert (
        compute_roc_auc(probabilities, labels)
        >= compute_roc_auc(recency, labels) - 0.02
    )
    assert np.mean((probabilities - labels) ** 2) < np.var(labels)


def test_future_activity_does_not_leak_into_forecast(frame):
    past_rows = [
        (n, [day(1 + k) for k in range(n % 9, 24, 1 + n % 11)]) for n in range(60)
    ]
    with_future_rows = [
        (n, [*dates, day(25)] if n % 2 else dates) for n, dates in past_rows
    ] + [(99, [day(26)])]
    past_only_df, with_future_df = (
        predict_return_probability(frame(DATE_LIST_SCHEMA, rows), day(24)).select(
            "user_id", "return_probability"
        )
        for rows in (past_rows, with_future_rows)
    )
    assert_rows(with_future_df, past_only_df)


def test_forecast_defaults_to_one_half_without_training_data(frame):
    new_users_df = frame(DATE_LIST_SCHEMA, [(1, [day(24) - timedelta(2)])])
    assert (
        predict_return_probability(new_users_df, day(24)).first().return_probability
        == 0.5
    )


def test_segments_have_lower_sse_than_active_day_bins(spark, data_dir):
    rows = activity_plans.user_activity_segments(spark, str(data_dir)).collect()
    _, masks, segments = map(np.array, zip(*rows))
    patterns = (masks[:, None] >> np.arange(32)) & 1
    baseline_bins = np.digitize(patterns.sum(axis=1), [2, 4, 8])
    assert set(segments) <= set(range(8))
    assert len(set(zip(masks, segments))) == len(set(masks))
    assert compute_within_cluster_sse(patterns, segments) < compute_within_cluster_sse(
        patterns, baseline_bins
    )


def test_one_segment_per_pattern_when_fewer_patterns_than_segments(frame):
    masks = [1, 1, 2, 3, 2**31]
    rows = cluster_activity_patterns(
        frame("datelist_int bigint", [(mask,) for mask in masks])
    ).collect()
    assert len(rows) == len(masks)
    assert len(set(rows)) == len({row.segment for row in rows}) == 4
