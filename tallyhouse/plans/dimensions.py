"""Plans for the cumulative players and actors tables and their SCD Type 2 histories."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import actors, players
from tallyhouse.jobs.corrections import RestatedHistory
from tallyhouse.plans.parameters import LAST_FILM_YEAR, LAST_SEASON
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Warehouse


def players_cumulative_step(
    spark: SparkSession, data_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Incrementally load one season into the cumulative players table."""
    seasons = read_raw(spark, data_dir, "player_seasons")
    warehouse = Warehouse.scratch(spark)
    players.seed_players(warehouse, seasons, season - 1)
    players.advance_players(warehouse, seasons, season)
    return warehouse.table(players.PLAYERS).read_partition(season)


def players_cumulative_backfill(
    spark: SparkSession, data_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Backfill the players snapshots for all seasons in one run."""
    warehouse = Warehouse.scratch(spark)
    players.backfill_players(
        warehouse, read_raw(spark, data_dir, "player_seasons"), season
    )
    return warehouse.table(players.PLAYERS).read()


def players_scd_job(
    spark: SparkSession, data_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Rebuild the catalog table that holds the SCD history of each player's scoring class."""
    warehouse = Warehouse.scratch(spark)
    source = warehouse.table(players.PLAYER_STATES)
    target = warehouse.table(players.PLAYERS_SCD)
    source.replace(players.states(read_raw(spark, data_dir, "player_seasons"), season))
    players.rebuild_class_history(spark, source.register(), target.register())
    return target.read()


def players_scd_incremental(
    spark: SparkSession, data_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Merge one season into the stored SCD history of player scoring class and activity."""
    seasons = read_raw(spark, data_dir, "player_seasons")
    warehouse = Warehouse.scratch(spark)
    players.seed_history(warehouse, players.states(seasons, season - 1), season - 1)
    players.advance_history(
        warehouse, players.get_states_for_season(seasons, season), season
    )
    return warehouse.table(players.PLAYERS_HISTORY).read_partition(season)


def scd_late_correction(
    spark: SparkSession, data_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Apply late-arriving corrections in daily batches, restating affected players' history."""
    seasons = read_raw(spark, data_dir, "player_seasons")
    history = RestatedHistory(Warehouse.scratch(spark), seasons, season)
    history.seed()
    history.apply_all(read_raw(spark, data_dir, "player_season_corrections"))
    return history.read()


def players_season_history(
    spark: SparkSession, data_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Explode the latest snapshot's history arrays into one row per player and season."""
    seasons = read_raw(spark, data_dir, "player_seasons")
    return players.explode_seasons(players.snapshot(seasons, season))


def players_scoring_ratio(
    spark: SparkSession, data_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Compute each player's ratio of latest-season to first-season points per game."""
    seasons = read_raw(spark, data_dir, "player_seasons")
    return players.compute_scoring_ratios(players.snapshot(seasons, season))


def player_state_changes(
    spark: SparkSession, data_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Label each player's season with its state transition, such as new, retired or returned."""
    seasons = read_raw(spark, data_dir, "player_seasons")
    return players.label_state_changes(players.states(seasons, season))


def player_attribute_scd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD history of height and college from raw rows with nulls and missing seasons."""
    seasons = read_raw(spark, data_dir, "player_seasons")
    return players.build_attribute_history(seasons, ("height", "college"))


def actors_cumulative_step(
    spark: SparkSession, data_dir: str, year: int = LAST_FILM_YEAR
) -> DataFrame:
    """Incrementally load one year of films into the cumulative actors table."""
    films = read_raw(spark, data_dir, "actor_films")
    warehouse = Warehouse.scratch(spark)
    actors.seed_actors(warehouse, films, year - 1)
    actors.advance_actors(warehouse, films, year)
    snapshot = warehouse.table(actors.ACTORS).read_partition(year)
    return snapshot.drop("years_since_last_active")


def actors_scd_backfill(
    spark: SparkSession, data_dir: str, year: int = LAST_FILM_YEAR
) -> DataFrame:
    """Backfill the full SCD history of actor quality class and activity in one run."""
    films = read_raw(spark, data_dir, "actor_films")
    warehouse = Warehouse.scratch(spark)
    actors.seed_history(warehouse, actors.states(films, year), year)
    history = warehouse.table(actors.ACTORS_HISTORY).read_partition(year)
    return history.drop("current_year")


def actors_scd_incremental(
    spark: SparkSession, data_dir: str, year: int = LAST_FILM_YEAR
) -> DataFrame:
    """Merge one year into the stored SCD history of actor quality class and activity."""
    films = read_raw(spark, data_dir, "actor_films")
    warehouse = Warehouse.scratch(spark)
    actors.seed_history(warehouse, actors.states(films, year - 1), year - 1)
    actors.advance_history(warehouse, actors.get_states_for_year(films, year), year)
    return warehouse.table(actors.ACTORS_HISTORY).read_partition(year)
