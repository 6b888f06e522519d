"""The cumulative players dimension and the SCD Type 2 histories derived from it."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lag, struct, when

from tallyhouse.functions.arrays import latest_to_first_ratio
from tallyhouse.functions.labels import label_by_threshold
from tallyhouse.operators.cumulative import CumulativeDimension
from tallyhouse.operators.dedup import deduplicate_by_max
from tallyhouse.operators.type2 import Type2History
from tallyhouse.sources.catalog import overwrite_table
from tallyhouse.sources.warehouse import Buckets, TableSpec, Warehouse

# Exclusive lower bound on points per game for each scoring class; all other players are "bad".
SCORING_CLASSES = ((20, "star"), (15, "good"), (10, "average"))
STATIC_COLUMNS = (
    "height",
    "college",
    "country",
    "draft_year",
    "draft_round",
    "draft_number",
)
SEASON_STATS = ("pts", "ast", "reb", "weight")

PLAYERS = TableSpec(
    "players",
    """player_name string, height string, college string, country string, draft_year string,
    draft_round string, draft_number string,
    seasons array<struct<season:int, pts:float, ast:float, reb:float, weight:int>>,
    scoring_class string, years_since_last_active int, is_active boolean, current_season int""",
    key=("player_name", "current_season"),
    partition_by=("current_season",),
    buckets=Buckets(("player_name",)),
)
PLAYER_STATES = TableSpec(
    "player_states",
    "player_name string, scoring_class string, is_active boolean, current_season int",
    key=("player_name", "current_season"),
)
PLAYERS_SCD = TableSpec(
    "players_scd",
    "player_name string, scoring_class string, start_date int, end_date int",
    key=("player_name", "start_date"),
)
PLAYERS_HISTORY = TableSpec(
    "players_history_scd",
    """player_name string, scoring_class string, is_active boolean, start_season int,
    end_season int, current_season int""",
    key=("player_name", "start_season", "current_season"),
    partition_by=("current_season",),
    buckets=Buckets(("player_name",)),
)

PLAYER_DIMENSION = CumulativeDimension(
    keys=("player_name",),
    period="current_season",
    static=STATIC_COLUMNS,
    history=("seasons",),
    latest=("scoring_class",),
    idle="years_since_last_active",
)
STATE_DIMENSION = replace(PLAYER_DIMENSION, static=(), history=())
CLASS_HISTORY = Type2History(("player_name",), "current_season", ("scoring_class",))
STATE_HISTORY = Type2History(
    ("player_name",),
    "current_season",
    ("scoring_class", "is_active"),
    "start_season",
    "end_season",
)


def build_observations(player_seasons: DataFrame) -> DataFrame:
    """Return one row per player and season played, keeping the duplicate with the highest stats."""
    ranking_columns = (*SEASON_STATS, *STATIC_COLUMNS)
    deduplicated = deduplicate_by_max(
        player_seasons.select("player_name", "season", *ranking_columns),
        ["player_name", "season"],
    )
    return deduplicated.select(
        "player_name",
        col("season").alias("current_season"),
        *STATIC_COLUMNS,
        array(struct("season", *SEASON_STATS)).alias("seasons"),
        label_by_threshold(col("pts"), SCORING_CLASSES, "bad").alias("scoring_class"),
    )


def get_season_classes(player_seasons: DataFrame) -> DataFrame:
    """Return the scoring class per player and season; much cheaper than ``build_observations``."""
    return player_seasons.groupBy(
        "player_name", col("season").alias("current_season")
    ).agg(
        label_by_threshold(F.max("pts"), SCORING_CLASSES, "bad").alias("scoring_class")
    )


def states(player_seasons: DataFrame, last_season: int) -> DataFrame:
    """Return scoring class and activity per player and season, without static or array columns."""
    return STATE_DIMENSION.backfill(get_season_classes(player_seasons), last_season)


def get_states_for_season(player_seasons: DataFrame, season: int) -> DataFrame:
    """Return the ``states`` rows for a single season."""
    return STATE_DIMENSION.snapshot(get_season_classes(player_seasons), season)


def snapshot(player_seasons: DataFrame, season: int) -> DataFrame:
    """Return the players dimension as of ``season``."""
    return PLAYER_DIMENSION.snapshot(build_observations(player_seasons), season)


def seed_players(warehouse: Warehouse, player_seasons: DataFrame, season: int) -> None:
    """Write the snapshot for ``season``."""
    warehouse.table(PLAYERS).replace_partition(season, snapshot(player_seasons, season))


def backfill_players(
    warehouse: Warehouse, player_seasons: DataFrame, last_season: int
) -> None:
    """Backfill the snapshot for every season through ``last_season``."""
    warehouse.table(PLAYERS).backfill_snapshots(
        build_observations(player_seasons),
        lambda observations, num_splits: PLAYER_DIMENSION.backfill(
            observations, last_season, num_splits
        ),
    )


def advance_players(
    warehouse: Warehouse, player_seasons: DataFrame, season: int
) -> None:
    """Incrementally load the snapshot for ``season`` from the previous season's snapshot."""
    observations = build_observations(player_seasons)
    warehouse.table(PLAYERS).advance(
        season - 1,
        season,
        lambda previous: PLAYER_DIMENSION.advance(previous, observations, season),
    )


def rebuild_class_history(
    spark: SparkSession, source_table: str, target_table: str
) -> None:
    """Overwrite a catalog table with the scoring class history built from a players table."""
    overwrite_table(CLASS_HISTORY.build(spark.table(source_table)), target_table)


def seed_history(warehouse: Warehouse, players: DataFrame, season: int) -> None:
    """Write the scoring class and activity history built from all snapshots through ``season``."""
    history = STATE_HISTORY.build(players.filter(col("current_season") <= season))
    warehouse.table(PLAYERS_HISTORY).replace_partition(season, history)


def advance_history(warehouse: Warehouse, players: DataFrame, season: int) -> None:
    """Incrementally load the history as of ``season``, reading only that season of ``players``."""
    warehouse.table(PLAYERS_HISTORY).advance(
        season - 1,
        season,
        lambda previous: STATE_HISTORY.advance(previous, players, season),
    )


def build_attribute_history(
    player_seasons: DataFrame, tracked_columns: tuple[str, ...]
) -> DataFrame:
    """Build an SCD Type 2 history of ``tracked_columns`` over each player's recorded seasons."""
    keys = ["player_name", "season"]
    observations = deduplicate_by_max(
        player_seasons.select(*keys, *tracked_columns), keys
    )
    history = Type2History(
        ("player_name",), "season", tracked_columns, "start_season", "end_season"
    )
    return history.build(observations, count_as="num_seasons")


def explode_seasons(players: DataFrame) -> DataFrame:
    """Explode a snapshot's ``seasons`` arrays into one row per player and season played."""
    return players.select("player_name", inline("seasons"))


def compute_scoring_ratios(players: DataFrame) -> DataFrame:
    """Compute each player's ratio of latest to first season points per game from one snapshot."""
    ratio = latest_to_first_ratio(col("seasons"), "pts")
    return players.select("player_name", ratio.alias("ratio_most_recent_to_first"))


def label_state_changes(players: DataFrame) -> DataFrame:
    """Label each player-season with its activity state transition from the previous season."""
    is_active = col("is_active")
    was_active = lag(is_active).over(
        Window.partitionBy("player_name").orderBy("current_season")
    )
    state = (
        when(was_active.isNull(), "New")
        .when(was_active & is_active, "Continued Playing")
        .when(was_active, "Retired")
        .when(is_active, "Returned from Retirement")
        .otherwise("Stayed Retired")
    )
    return players.select("player_name", "current_season", state.alias("state"))
