"""Tests for column expressions."""

import ipaddress
import json
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from tallyhouse.functions.arrays import extend, latest_to_first_ratio, set_position
from tallyhouse.functions.bitmasks import count_active_days, dates_to_bitmask
from tallyhouse.functions.labels import label_by_substring, label_by_threshold
from tests.support import day


@pytest.fixture(scope="module")
def evaluate(frame):
    """Return a helper that evaluates an expression on each input value, passed as column ``x``."""

    def evaluate_expr(build_expr, data_type, values):
        df = frame(f"x {data_type}", [(value,) for value in values])
        return [row[0] for row in df.select(build_expr(col("x"))).collect()]

    return evaluate_expr


def test_tier_thresholds_are_exclusive_and_null_gets_lowest_tier(evaluate):
    thresholds = [(10, "average"), (20, "star"), (15, "good")]
    actual = evaluate(
        lambda x: label_by_threshold(x, thresholds, "bad"),
        "float",
        [20.1, 20, 15, 10, None],
    )
    assert actual == ["star", "good", "average", "bad", "bad"]


def test_label_by_substring_uses_first_literal_match(evaluate):
    rules = [("t.ex", "First"), ("%", "Percent"), ("ex", "Last")]
    texts = ["a t.ex", "tXex", "100%", "T.EX", None]
    actual = evaluate(lambda x: label_by_substring(x, rules, x), "string", texts)
    assert actual == ["First", "Last", "Percent", "T.EX", None]


@pytest.mark.parametrize(
    ("include_today", "expected"),
    [(True, (0xC1000001, 4, 2, 1)), (False, (0x82000002, 3, 2, 0))],
)
def test_bitmask_stores_latest_day_in_most_significant_bit(
    evaluate, include_today, expected
):
    def summarize_activity(dates):
        mask = dates_to_bitmask(dates, lit(day(31)), include_today)
        return struct(
            mask,
            count_active_days(mask),
            count_active_days(mask, 0, 6),
            count_active_days(mask, 7, 13),
        )

    dates = [day(31) - timedelta(days_ago) for days_ago in (0, 1, 7, 31, 32)]
    assert evaluate(summarize_activity, "array<date>", [dates]) == [expected]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.lists(st.dates(date(2023, 1, 1), date(2023, 4, 30))), min_size=1))
def test_bitmask_sets_one_bit_per_distinct_recent_date(evaluate, date_lists):
    offset_sets = [
        {(day(31) - active_date).days for active_date in dates} for dates in date_lists
    ]
    expected = [
        sum(2 ** (31 - offset) for offset in offsets if 0 <= offset <= 31)
        for offsets in offset_sets
    ]
    assert (
        evaluate(lambda x: dates_to_bitmask(x, lit(day(31))), "array<date>", date_lists)
        == expected
    )


def test_set_position_pads_replaces_and_keeps_later_entries(evaluate):
    arrays = [None, [], [1], [1, 2], [1, 2, 3], [1, 2, 3, 4]]
    actual = evaluate(
        lambda x: set_position(x, 3, lit(9), lit(0)), "array<int>", arrays
    )
    assert actual == [
        [0, 0, 9],
        [0, 0, 9],
        [1, 0, 9],
        [1, 2, 9],
        [1, 2, 9],
        [1, 2, 9, 4],
    ]


def test_extend_treats_null_as_empty_array(evaluate):
    assert evaluate(lambda x: extend(x, x), "array<int>", [None, [1]]) == [[], [1, 1]]


def test_ratio_treats_zero_denominator_as_one(evaluate):
    histories = [
        [{"v": first}, {"v": last}] for first, last in [(0, 8), (4, 2), (None, 2)]
    ]
    actual = evaluate(
        lambda x: latest_to_first_ratio(x, "v"),
        "array<struct<v:float>>",
        [*histories, []],
    )
    assert actual == [8.0, 0.5, None, None]
