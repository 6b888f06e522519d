"""Test plans on small inputs against hand-computed expected results."""

import hashlib

import pytest

from tallyhouse.jobs import game_facts, rollups
from tallyhouse.jobs.corrections import RestatedHistory
from tallyhouse.operators.experiments import Experiment
from tallyhouse.plans.registry import PLANS
from tests.awkward_tables import write_tables
from tests.support import assert_rows, march_datetime, list_parquet_files, day


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a plan on tables, each given as column names followed by rows."""

    def run_plan(plan_name, **tables):
        records = {
            name: [dict(zip(columns.split(), row, strict=True)) for row in rows]
            for name, (columns, *rows) in tables.items()
        }
        write_tables(tmp_path, records)
        return PLANS[plan_name](spark, str(tmp_path))

    return run_plan


def test_grouping_sets_count_team_wins_and_corrected_scores_once(run):
    result_df = run(
        "game_grouping_sets",
        games=[
            "game_id season home_team_id visitor_team_id home_team_wins",
            *[(1, 2020, 10, 20, 1), (1, 2020, 10, 20, None), (2, None, 10, 20, 0)],
        ],
        game_details=[
            "game_id player_id team_id pts",
            *[(1, 7, 10, 5.0), (1, 7, 10, 8.0), (1, 8, 10, 2.0), (2, 7, 20, None)],
            *[(3, 7, 10, 50.0), (2, 8, None, 50.0)],
        ],
    )
    assert_rows(
        result_df,
        [
            ("player_team", 7, 10, None, 8.0, 1, 1),
            ("player_team", 7, 20, None, 0.0, 1, 1),
            ("player_team", 8, 10, None, 2.0, 1, 1),
            ("player_season", 7, None, 2020, 8.0, 1, 1),
            ("player_season", 7, None, None, 0.0, 1, 1),
            ("player_season", 8, None, 2020, 2.0, 1, 1),
            ("team", None, 10, None, 10.0, 1, 1),
            ("team", None, 20, None, 0.0, 1, 1),
        ],
    )


def test_point_in_time_join_uses_scoring_class_before_season(run):
    result_df = run(
        "scd_point_in_time_points",
        player_seasons=["player_name season pts", ("A", 2018, 21.0), ("A", 2021, 10.0)],
        games=["game_id season", (1, 2021), (2, 2021), (3, 2022)],
        game_details=[
            "game_id player_id player_name pts",
            *[(1, 1, "A", 10.0), (2, 1, "A", 20.0), (3, 1, "A", 4.0)],
            *[(1, 2, "a", 6.0), (2, 2, "a", None)],
        ],
    )
    expected = [
        (2021, "star", 1, 2, 15.0),
        (2021, "unknown", 1, 1, 6.0),
        (2022, "bad", 1, 1, 4.0),
    ]
    assert_rows(result_df, expected)


def test_player_state_changes_track_retirement_and_return(run):
    seasons = [("A", season) for season in (2018, 2019, 2019, 2022, 2023)]
    result_df = run(
        "player_state_changes", player_seasons=["player_name season", *seasons]
    )
    states = [
        "New",
        "Continued Playing",
        "Retired",
        "Stayed Retired",
        "Returned from Retirement",
    ]
    assert_rows(result_df, [("A", 2018 + n, state) for n, state in enumerate(states)])


def test_funnel_counts_only_signups_strictly_after_visit_on_same_day(run):
    result_df = run(
        "channel_signup_funnel",
        web_events=[
            "user_id event_time url referrer",
            *[
                (1, march_datetime(1, "09:00"), "/signup", "t.ex/crwv"),
                (1, march_datetime(1), "/api/v1/user", None),
            ],
            *[
                (2, march_datetime(1), "/signup", "t.ex"),
                (2, march_datetime(1), "/api/v1/user", None),
            ],
            *[
                (3, march_datetime(1), "/signup", None),
                (3, march_datetime(2), "/api/v1/user", "crewvane"),
            ],
            (4, march_datetime(1), "/", "tXex"),
        ],
    )
    expected = [
        ("Tessik", 2, 2, 1, 0.5),
        ("Direct", 1, 1, 0, 0.0),
        ("Other", 1, 0, 0, 0.0),
    ]
    assert_rows(result_df, expected)


def test_host_weekly_rolling_windows_include_days_without_hits(run):
    hits = [("h", march_datetime(24))] * 7 + [("h", march_datetime(31))] * 14
    result_df = run("host_trend_smoothing", web_events=["host event_time", *hits])
    first_week = [("h", day(n), 7 * (n == 24), 7, 0, 1.0, None) for n in range(24, 31)]
    assert_rows(result_df, [*first_week, ("h", day(31), 14, 14, 7, 2.0, 2.0)])


def test_cohort_weeks_run_from_monday_to_sunday(run):
    hits = [
        (1, march_datetime(13)),
        (2, march_datetime(19)),
        (2, march_datetime(27)),
        (2, march_datetime(31)),
        (3, march_datetime(27)),
    ]
    assert_rows(
        run("cohort_retention_matrix", web_events=["user_id event_time", *hits]),
        [
            *[
                (day(13), 0, 2, 2, 1.0),
                (day(13), 1, 2, 0, 0.0),
                (day(13), 2, 2, 1, 0.5),
            ],
            (day(27), 0, 1, 1, 1.0),
        ],
    )


def test_medal_join_does_not_inflate_kill_counts(run):
    result_df = run(
        "match_dashboard_extract",
        matches=[
            "match_id mapid completion_date",
            *((match_id, "m", march_datetime(1)) for match_id in "abc"),
        ],
        match_details=[
            "match_id player_gamertag player_total_kills player_total_deaths",
            *[
                ("a", "x", 3, 1),
                ("a", "x", 3, 1),
                ("b", "x", 4, None),
                ("z", "y", 9, 9),
            ],
        ],
        medals_matches_players=[
            "match_id player_gamertag medal_id medal_count",
            *[("a", "x", 1, 2), ("a", "x", 2, 5), ("a", "x", 2, 5), ("c", "w", 1, 1)],
        ],
    )
    assert_rows(result_df, [(day(1), None, "m", 3, 1, 7, 1, 8)])


def test_orphan_key_counts_include_duplicates(run):
    result_df = run(
        "orphan_key_audit",
        web_events=["device_id", (1,), (2,), (2,), (None,)],
        devices=["device_id", (1,), (1,), (None,)],
        game_details=["game_id team_id", (5, 6)],
        games=["game_id", (5,)],
        match_details=["match_id", ("a",), ("A",)],
        matches=["match_id", ("a",)],
    )
    assert_rows(
        result_df,
        [
            ("web_events.device_id", "2", 2),
            ("game_details.team_id", "6", 1),
            ("match_details.match_id", "A", 1),
        ],
    )


def test_hash_buckets_are_split_evenly_across_treatments(run):
    treatments = [
        *[("Blue", "Welcome", 1), ("Green", "Start today", 1), ("Red", "Welcome", 2)],
        *[("Orange", "Start today", 2), ("blue", "Welcome", 1)],
    ]
    digests = {
        n: hashlib.md5(f"button_color_v3:{n}".encode()).hexdigest() for n in range(40)
    }
    expected = [
        (n, *treatments[int(digest[:8], 16) % 10_000 // 2_000])
        for n, digest in digests.items()
    ]
    assert {row[1:] for row in expected} == set(treatments)
    hits = [(n % 40, "/tasks") for n in range(80)] + [(99, "/tasks/"), (None, "/tasks")]
    assert_rows(
        run("experiment_treatments", web_events=["user_id url", *hits]), expected
    )


def test_device_users_are_paginated_in_sorted_order(raw):
    hits_df = raw(
        "web_events", "user_id device_id", [(n, 1) for n in (9, 3, 3, 5, None, 7, 1)]
    )
    devices_df = raw(
        "devices", "device_id device_type", [(1, "phone"), (1, "phone"), (2, "tv")]
    )
    pages_df = rollups.paginate_device_users(
        rollups.aggregate_by_user_and_device(hits_df), devices_df, page_size=2
    )
    assert_rows(
        pages_df,
        [(1, "phone", 1, [1, 3]), (1, "phone", 2, [5, 7]), (1, "phone", 3, [9])],
    )


def test_browser_activity_maps_contain_dates_and_bitmasks(run):
    result_df = run(
        "user_browser_activity_maps",
        web_events=[
            "user_id device_id event_time",
            (1, 1, march_datetime(31)),
            (1, 1, march_datetime(29)),
            (1, 2, march_datetime(30)),
        ],
        devices=["device_id browser_type", (1, "pilot"), (2, None)],
    )
    dates = {"pilot": [day(29), day(31)], "unknown": [day(30)]}
    assert_rows(
        result_df, [(1, dates, {"pilot": 0xA0000000, "unknown": 0x40000000}, day(31))]
    )


def test_referrer_rule_extracts_domains(run):
    referrers = [
        "https://WWW.A.example:80/x",
        "ftp://a.example?b://c",
        "x://www.www.É#",
        "a",
        None,
    ]
    result_df = run(
        "referrer_domain_custom_rule", web_events=["referrer", *zip(referrers)]
    )
    assert_rows(
        result_df, [(None, "a.example", 2), (None, "www.É", 1), (None, None, 2)]
    )


def test_search_terms_distinguish_null_url_from_empty_path(run):
    urls = [None, None, "", "?q=a", "/s?x=1&q=b&q=c", "/s?q=b", "/s?q="]
    assert_rows(
        run("search_terms_custom_records", web_events=["url", *zip(urls)]),
        [(None, None, 2), ("", None, 1), ("", "a", 1), ("/s", "b", 2), ("/s", "", 1)],
    )


def test_welch_t_test_with_unequal_variances(frame):
    rows = [
        ("control", 1.0),
        ("control", 2.0),
        ("control", 3.0),
        ("test", 3.0),
        ("test", 7.0),
    ]
    result_df = Experiment("e").compare_means(
        frame("cell string, spent double", rows), "spent"
    )
    # The sample variances are 1 and 8, the squared standard errors 1/3 and 4, and the means 2 and 5.
    assert_rows(result_df, [("e", 3, 2, 2.0, 5.0, 1.5, 3 / (13 / 3) ** 0.5, 338 / 289)])


def test_profile_upsert_preserves_first_visit_values_including_nulls(run):
    result_df = run(
        "visitor_profile_upsert",
        web_events=[
            "user_id event_time referrer url device_id",
            *[
                (1, march_datetime(1), None, "/a", 5),
                (1, march_datetime(31), "r", None, None),
            ],
            *[
                (2, march_datetime(30), "a", "/b", 1),
                (2, march_datetime(30), "b", "/a", 2),
                (3, march_datetime(2), "r", "/", 3),
            ],
        ],
    )
    assert_rows(
        result_df,
        [
            (1, march_datetime(1), None, march_datetime(31), None, None),
            (2, march_datetime(30), "b", march_datetime(30), "/b", 1),
            (3, march_datetime(2), "r", march_datetime(2), "/", 3),
        ],
    )


def test_box_scores_are_loaded_as_facts_or_quarantined_with_reason(raw, warehouse):
    playing_times = ["31:07", "5", "1000", "3:60", "7\n", None]
    rows = [(1, n, 10 + n, min_played) for n, min_played in enumerate(playing_times)]
    rows += [(None, 1, 1, ""), (1, None, 1, ""), (2, 1, 1, "")]
    details_df = raw("game_details", "game_id player_id team_id min_played", rows)
    games_df = raw("games", "game_id home_team_id", [(1, 10)])
    for _ in range(2):
        game_facts.load_game_facts(warehouse, details_df, games_df)
    facts_df = (
        warehouse.table(game_facts.GAME_FACTS)
        .read()
        .select("is_home", "seconds_played")
    )
    assert_rows(facts_df, [(True, 1867), (False, 300), *[(False, None)] * 4])
    reasons = ["game_id is missing", "player_id is missing", "the game is not listed"]
    assert_rows(
        warehouse.table(game_facts.QUARANTINE).read().select("reason"), zip(reasons)
    )


def test_restatement_updates_only_affected_players_and_ignores_stale_corrections(
    spark, raw, warehouse
):
    seasons_df = raw(
        "player_seasons", "player_name season pts", [(n, 2021, 12.0) for n in "ABCD"]
    )
    corrections_df = raw(
        "player_season_corrections",
        "correction_id received_on player_name season pts is_withdrawn",
        [
            *[(5, day(1), "A", 2021, 25.0, None), (4, day(2), "A", 2021, 1.0, False)],
            *[(6, day(1), "B", 2021, 30.0, True), (7, day(2), "C", 2021, 15.0, False)],
        ],
    )
    history = RestatedHistory(warehouse, seasons_df, 2021)
    history.seed()
    files_after_seed = list_parquet_files(warehouse.root)
    history.apply_all(corrections_df)
    files_after_corrections = list_parquet_files(warehouse.root)
    history.apply_all(corrections_df)
    assert (
        files_after_seed < files_after_corrections == list_parquet_files(warehouse.root)
    )
    assert (
        spark.read.parquet(
            *map(str, files_after_corrections - files_after_seed)
        ).count()
        == 3
    )
    assert_rows(
        history.read().select("player_name", "scoring_class", "restated_on"),
        [("A", "star", day(1)), ("C", "average", None), ("D", "average", None)],
    )
