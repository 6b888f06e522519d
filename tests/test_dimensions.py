"""Tests for cumulative dimensions, SCD Type 2 histories, and the players and actors tables."""

import random

import pytest
from pyspark.sql.functions import col, explode, sequence

from tallyhouse.jobs import actors, players
from tallyhouse.operators.type2 import Type2History
from tallyhouse.sources.warehouse import MissingPartitionError
from tests.support import assert_rows

SCD2_HISTORY = Type2History(("k",), "period", ("v",), "first", "last")
SNAPSHOT_SCHEMA = "k string, period int, v string"
HISTORY_SCHEMA = "k string, v string, first int, last int"


@pytest.fixture
def seasons(raw):
    return raw(
        "player_seasons",
        "player_name season pts college",
        [
            ("Ash", 2000, 21.0, None),
            ("Ash", 2003, 5.0, "North"),
            ("Ash", 2003, None, "South"),
            ("Bo", 2001, 16.0, "East"),
            ("Bo", 2002, None, "West"),
        ],
    )


def test_inactive_seasons_carry_forward_history_and_scoring_class(seasons, warehouse):
    players.backfill_players(warehouse, seasons, 2003)
    player_df = warehouse.table(players.PLAYERS).read().filter("player_name = 'Ash'")
    columns = [
        "current_season",
        "years_since_last_active",
        "seasons.season",
        "scoring_class",
    ]
    assert_rows(
        player_df.select(*columns, "college"),
        [
            (2000, 0, [2000], "star", None),
            (2001, 1, [2000], "star", None),
            (2002, 2, [2000], "star", None),
            (2003, 0, [2000, 2003], "bad", "North"),
        ],
    )


def test_incremental_loads_with_rerun_match_backfill(seasons, warehouse):
    players.seed_players(warehouse, seasons, 1999)
    for season in (2000, 2001, 2002, 2003, 2002):
        players.advance_players(warehouse, seasons, season)
    backfill_df = players.PLAYER_DIMENSION.backfill(
        players.build_observations(seasons), 2003
    )
    assert_rows(warehouse.table(players.PLAYERS).read(), backfill_df)


def test_skipped_season_raises_missing_partition_error(seasons, warehouse):
    players.seed_players(warehouse, seasons, 2001)
    with pytest.raises(MissingPartitionError, match="2002"):
        players.advance_players(warehouse, seasons, 2003)


def test_actor_quality_class_uses_mean_rating_of_latest_year(raw, warehouse):
    films_df = raw(
        "actor_films",
        "actorid filmid release_year rating",
        [
            ("a", "z", 2020, 9.0),
            ("a", "y", 2021, 7.9),
            ("a", "x", 2021, 8.1),
            ("a", "w", None, 1.0),
        ],
    )
    actors.seed_actors(warehouse, films_df, 2020)
    for _ in range(2):
        actors.advance_actors(warehouse, films_df, 2021)
    stored_df = warehouse.table(actors.ACTORS).read()
    assert_rows(
        stored_df.select("current_year", "films.filmid", "quality_class"),
        [(2020, ["z"], "star"), (2021, ["z", "x", "y"], "good")],
    )


def test_class_history_job_overwrites_target_by_column_name(spark, frame, tmp_path):
    frame(
        "player_name string, current_season bigint, scoring_class string",
        [
            ("A", 2001, "Good"),
            ("A", 2002, "Good"),
            ("A", 2003, "Bad"),
            ("B", 2003, "Bad"),
        ],
    ).createOrReplaceTempView("some_players")
    stale_df = frame(
        "end_date bigint, start_date bigint, scoring_class string, player_name string",
        [(1, 1, "Stale", "Z")],
    )
    stale_df.write.saveAsTable("some_history", path=str(tmp_path / "history"))
    players.rebuild_class_history(spark, "some_players", "some_history")
    assert_rows(
        spark.table("some_history"),
        [(2002, 2001, "Good", "A"), (2003, 2003, "Bad", "A"), (2003, 2003, "Bad", "B")],
    )


def test_scd2_build_merges_consecutive_nulls_and_ignores_period_gaps(frame):
    snapshots_df = frame(
        SNAPSHOT_SCHEMA,
        [("k", 1, "A"), ("k", 2, None), ("k", 3, None), ("k", 4, "A"), ("k", 9, "A")],
    )
    expected = [("k", "A", 1, 1, 1), ("k", None, 2, 3, 2), ("k", "A", 4, 9, 2)]
    assert_rows(SCD2_HISTORY.build(snapshots_df, count_as="n"), expected)


def test_scd2_advance_handles_unchanged_changed_missing_and_new_keys(frame):
    history_df = frame(
        HISTORY_SCHEMA,
        [
            ("same", "Z", 0, 0),
            ("same", "A", 1, 2),
            ("null", None, 1, 2),
            ("changed", "A", 1, 2),
            ("gone", "A", 1, 2),
        ],
    )
    snapshot_df = frame(
        SNAPSHOT_SCHEMA,
        [("same", 3, "A"), ("null", 3, None), ("changed", 3, None), ("new", 3, None)],
    )
    assert_rows(
        SCD2_HISTORY.advance(history_df, snapshot_df, 3),
        [
            ("same", "Z", 0, 0),
            ("same", "A", 1, 3),
            ("null", None, 1, 3),
            ("changed", "A", 1, 2),
            ("changed", None, 3, 3),
            ("gone", "A", 1, 2),
            ("new", None, 3, 3),
        ],
    )


def test_scd2_history_round_trips_to_snapshots(frame):
    rng = random.Random(3)
    values = ["A", "B", None]
    rows = [(str(k), p, rng.choice(values)) for k in range(20) for p in range(k % 5, 9)]
    history_df = SCD2_HISTORY.build(frame(SNAPSHOT_SCHEMA, rows))
    assert_rows(history_df.select("k", explode(sequence("first", "last")), "v"), rows)


def test_stored_history_matches_full_rebuild_after_rerun(seasons, warehouse):
    states_df = players.states(seasons, 2003)
    players.seed_history(warehouse, states_df, 2001)
    for season in (2002, 2003, 2003):
        players.advance_history(warehouse, states_df, season)
    table = warehouse.table(players.PLAYERS_HISTORY)
    assert_rows(players.STATE_HISTORY.build(states_df), table.read_partition(2003))
    assert table.has_partition(2001)


def test_scd2_lookup_returns_latest_version_as_of_period(frame, as_if_large):
    history_df = frame(HISTORY_SCHEMA, [("k", "A", 2, 3), ("k", "B", 6, 6)])
    facts_df = frame(
        "k string, t int", [("k", t) for t in (1, 2, 5, 5, 6, 9)] + [(None, 5)]
    )
    assert_rows(
        SCD2_HISTORY.look_up(facts_df, history_df, col("t")).select("t", "v"),
        [(1, None), (2, "A"), (5, "A"), (5, "A"), (6, "B"), (9, "B"), (5, None)],
    )
