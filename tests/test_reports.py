"""Tests for funnels, trends, streaks, sessions and experiments against known results."""

import hashlib
import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds

from tallyhouse.jobs import experiments
from tallyhouse.operators import funnels, trends
from tallyhouse.operators.experiments import Experiment
from tallyhouse.operators.sequences import compute_max_rolling_sum, longest_streak
from tallyhouse.operators.sessions import sessionize
from tallyhouse.session import session_settings
from tests.support import assert_rows, march_datetime, day


@pytest.mark.parametrize(
    ("include_exits", "expected"), [(False, (1, 1.0)), (True, (2, 0.5))]
)
def test_last_hit_of_day_counts_only_when_exits_are_included(
    raw, include_exits, expected
):
    page_views = [("/a", "10:00"), ("/a", "10:00"), ("/goal", "11:00"), ("/a", "12:00")]
    rows = [(1, url, march_datetime(1, time)) for url, time in page_views] + [
        (1, "/goal", march_datetime(2))
    ]
    conversion_df = funnels.compute_page_conversion(
        raw("web_events", "user_id url event_time", rows), "/goal", include_exits
    )
    assert_rows(conversion_df.filter("url = '/a'").drop("url"), [expected])


@pytest.mark.parametrize(("calendar", "expected"), [(False, (7, 8)), (True, (7, 7))])
def test_weekly_windows_use_rows_or_calendar_days(frame, calendar, expected):
    rows = [(1, day(n), 1) for n in range(1, 15)]
    daily_hits_df = frame("k int, event_date date, num_hits bigint", rows)
    last_day_df = trends.build_rolling_report(
        daily_hits_df, ["k"], calendar=calendar
    ).filter("running_total = 14")
    assert_rows(
        last_day_df.select("weekly_rolling_count", "previous_weekly_rolling_count"),
        [expected],
    )


@pytest.fixture
def outcomes(spark):
    """Yield win/loss sequences by key, including one that spans several range partitions."""
    rng = random.Random(5)
    lengths = {"hot": 400, "short": 3, None: 30}
    wins = {
        key: [int(rng.random() < 0.8) for _ in range(n)] for key, n in lengths.items()
    }
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield {**wins, "never": [0, 0], "always": [1] * 200}


def build_outcomes_df(frame, outcomes):
    rows = [
        (key, t, won) for key, wins in outcomes.items() for t, won in enumerate(wins)
    ]
    random.Random(0).shuffle(rows)
    return frame("k string, t int, won int", rows)


def test_longest_streak_matches_brute_force(frame, outcomes):
    expected = [
        (key, len(wins), max(sum(run) for _, run in groupby(wins)))
        for key, wins in outcomes.items()
    ]
    assert_rows(
        longest_streak(
            build_outcomes_df(frame, outcomes), ["k"], ["t"], col("won") == 1
        ),
        expected,
    )


def test_max_rolling_sum_matches_brute_force(frame, outcomes):
    expected = []
    for key, wins in outcomes.items():
        rolling_sums = [
            sum(wins[max(0, end - 9) : end + 1]) for end in range(len(wins))
        ]
        expected.append(
            (key, len(wins), max(rolling_sums), rolling_sums.index(max(rolling_sums)))
        )
    assert_rows(
        compute_max_rolling_sum(
            build_outcomes_df(frame, outcomes), ["k"], ["t"], col("won"), 10
        ),
        expected,
    )


def test_gap_equal_to_timeout_does_not_split_session(frame):
    seconds_df = frame(
        "k string, s bigint", [(None, s) for s in (-1, 0, 300, 601, 601, None)]
    )
    events_df = seconds_df.withColumn("time", timestamp_seconds("s"))
    sessions_df = sessionize(events_df, ["k"], "time", timedelta(minutes=5))
    bounds_df = sessions_df.select(
        unix_seconds("session_start"), unix_seconds("session_end"), "num_events"
    )
    assert_rows(bounds_df, [(-1, 600, 3), (601, 901, 2)])


def test_assignment_uses_hash_buckets_and_weights(spark):
    def get_bucket(user_id):
        return (
            int(hashlib.md5(f"trial:{user_id}".encode()).hexdigest()[:8], 16) % 10_000
        )

    experiment = Experiment("trial", {"small": 1, "off": 0, "large": 3})
    assert_rows(
        experiment.assign(spark.range(-5, 500), "id"),
        [
            (n, "trial", get_bucket(n), "small" if get_bucket(n) < 2500 else "large")
            for n in range(-5, 500)
        ],
    )


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": 2, "b": -1}])
def test_experiment_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        Experiment("trial", weights)


def test_allocation_check_flags_empty_cell(frame):
    allocation_df = Experiment("trial").check_allocation(
        frame("cell string", [("control",)] * 100)
    )
    assert_rows(
        allocation_df,
        [("control", 100, 50.0, 10.0, True), ("test", 0, 50.0, -10.0, True)],
    )


def test_rate_comparison_with_known_counts(frame):
    rows = [("control", n < 20) for n in range(100)] + [
        ("test", n < 40) for n in range(100)
    ]
    result_df = Experiment("trial").compare_rates(
        frame("cell string, won boolean", rows), "won"
    )
    z_score = 0.2 / (0.3 * 0.7 * 0.02) ** 0.5
    assert_rows(result_df, [("trial", 100, 100, 0.2, 0.4, 1.0, z_score, True)])


def test_comparisons_return_null_for_undefined_statistics(frame):
    control_only_df = frame(
        "cell string, won boolean, spent double", [("control", False, 0.0)]
    )
    expected = [("trial", 1, 0, 0.0, None, None, None, None)]
    assert_rows(Experiment("trial").compare_rates(control_only_df, "won"), expected)
    assert_rows(Experiment("trial").compare_means(control_only_df, "spent"), expected)


def test_signups_count_only_within_24_hours_after_exposure(raw):
    signups = {
        1: [march_datetime(1)],
        2: [march_datetime(2)],
        3: [march_datetime(2, "12:00:01")],
        4: [march_datetime(1, "11:00"), march_datetime(1, "13:00")],
    }
    rows = [(user, "/shown", march_datetime(1)) for user in signups] + [
        (5, "/join", march_datetime(1))
    ]
    rows += [(user, "/join", time) for user, times in signups.items() for time in times]
    rows += [
        (1, "/", march_datetime(7)),
        (2, "/", march_datetime(8)),
        (3, "/", march_datetime(14)),
        (4, "/", march_datetime(15)),
    ]
    hits_df = raw("web_events", "user_id url event_time", rows)
    assert_rows(
        experiments.compute_signup_outcomes(hits_df, "/shown", "/join"),
        [(1, False, False), (2, True, True), (3, False, True), (4, True, False)],
    )
