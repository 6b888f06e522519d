"""Plans for game and box-score reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import game_facts, games, players
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Warehouse


def game_details_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate box scores, keeping one intact source row per player and game."""
    return games.deduplicate_details(read_raw(spark, data_dir, "game_details"))


def game_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the player-game fact table, quarantining rejected rows."""
    warehouse = Warehouse.scratch(spark)
    game_facts.load_game_facts(warehouse, *_read_details_and_games(spark, data_dir))
    return warehouse.table(game_facts.GAME_FACTS).read()


def game_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate points and wins by player and team, by player and season, and by team."""
    return games.aggregate_points_and_wins(*_read_details_and_games(spark, data_dir))


def game_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top scorers for a single team and a single season, and the team with most wins."""
    return games.get_leaders_by_level(game_grouping_sets(spark, data_dir))


def team_best_90_game_stretch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's maximum number of wins in a rolling 90-game window."""
    return games.compute_max_rolling_wins(read_raw(spark, data_dir, "games"), length=90)


def player_scoring_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's longest streak of games with more than 10 points."""
    return games.find_longest_scoring_streaks(
        *_read_details_and_games(spark, data_dir), above=10
    )


def scd_point_in_time_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate points by prior-season scoring class using a point-in-time SCD Type 2 lookup."""
    season_classes = players.get_season_classes(
        read_raw(spark, data_dir, "player_seasons")
    )
    history = players.CLASS_HISTORY.build(season_classes)
    return games.aggregate_points_by_prior_class(
        *_read_details_and_games(spark, data_dir), history
    )


def _read_details_and_games(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_raw(spark, data_dir, "game_details"), read_raw(spark, data_dir, "games")
