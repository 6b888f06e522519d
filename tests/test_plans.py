"""Tests comparing each plan's output with its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tallyhouse.plans.registry import PLANS
from tallyhouse.session import session_settings
from tests.support import FORCE_SALTED_JOIN_SETTINGS, assert_matches_sql

REFERENCE_SQL = {
    name: getattr(import_module(f"{plan.__module__}_sql"), name.upper(), None)
    for name, plan in PLANS.items()
}
EXACT_PLANS = [name for name, sql in REFERENCE_SQL.items() if sql]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Yield a future per selected test. They run concurrently, as a serial run leaves cores idle."""
    cases = {
        "sample": (sample_dir, {}),
        "awkward_as_if_large": (awkward_dir, FORCE_SALTED_JOIN_SETTINGS),
    }

    def compare_to_reference(name, tables):
        session, (data_dir, settings) = spark.newSession(), cases[tables]
        with session_settings(session, settings):
            assert_matches_sql(
                PLANS[name](session, str(data_dir)), REFERENCE_SQL[name], data_dir
            )

    selected_tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (params["name"], params["tables"]): pool.submit(compare_to_reference, **params)
        for params in (item.callspec.params for item in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward_as_if_large"])
@pytest.mark.parametrize("name", EXACT_PLANS)
def test_plan_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_only_approximate_ml_and_file_size_plans_lack_reference_sql():
    assert set(PLANS) - set(EXACT_PLANS) == {
        "rolling_unique_visitors_approx",
        "hits_per_visitor_percentiles_approx",
        "user_return_prediction",
        "user_activity_segments",
        "events_layout_comparison",
        "events_partition_stats",
        "match_layout_comparison",
    }
