"""Reports on basketball games and their box scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    posexplode,
    when,
)

from tallyhouse.functions.conditions import all_not_null
from tallyhouse.jobs.players import CLASS_HISTORY
from tallyhouse.operators.dedup import deduplicate_by_max
from tallyhouse.operators.grouping import aggregate_levels, filter_to_max
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.sequences import compute_max_rolling_sum, longest_streak
from tallyhouse.sources.scratch import materialize

BOX_SCORE_KEY = ("game_id", "player_id")


def deduplicate_details(game_details: DataFrame) -> DataFrame:
    """Keep the full row with the most points per game and player. Null IDs compare as equal."""
    return deduplicate_by_max(game_details, BOX_SCORE_KEY, by=["pts"])


def get_box_scores(game_details: DataFrame, *columns: str) -> DataFrame:
    """Return the top row per non-null game and player, ranked by ``pts``, then by ``columns``."""
    valid_details = game_details.filter(all_not_null(*BOX_SCORE_KEY))
    return deduplicate_by_max(
        valid_details.select(*BOX_SCORE_KEY, "pts", *columns), BOX_SCORE_KEY
    )


def aggregate_points_and_wins(game_details: DataFrame, games: DataFrame) -> DataFrame:
    """Aggregate points, games and wins by player and team, by player and season, and by team.

    The team level is pre-aggregated per game so that a win counts once, not once per player.
    This avoids a distinct count, which would multiply the shuffled rows.
    """
    game_results = deduplicate_by_max(
        games.select(
            "game_id", "home_team_wins", "season", "home_team_id", "visitor_team_id"
        ),
        ["game_id"],
    )
    home_team_wins = col("home_team_wins")
    winning_team_id = when(home_team_wins == 1, col("home_team_id")).when(
        home_team_wins == 0, col("visitor_team_id")
    )
    box_scores = get_box_scores(game_details, "team_id").filter(all_not_null("team_id"))
    appearances = join_lookup(
        box_scores, game_results, ["game_id"], hot_keys_in=game_details
    )
    aggregates = aggregate_levels(
        appearances.withColumn("won", col("team_id") == winning_team_id),
        {
            "player_team": ("player_id", "team_id"),
            "player_season": ("player_id", "season"),
            "team": ("team_id", "game_id"),
        },
        coalesce(F.sum("pts"), lit(0.0)).alias("points"),
        count("*").alias("games"),
        count_if("won").alias("wins"),
    )
    count_cap = when(col("aggregation_level") == "team", 1)
    return aggregates.groupBy(
        "aggregation_level", "player_id", "team_id", "season"
    ).agg(
        F.sum("points").alias("total_points"),
        F.sum(least("games", count_cap)).alias("num_games"),
        F.sum(least("wins", count_cap)).alias("num_wins"),
    )


def get_leaders_by_level(totals: DataFrame) -> DataFrame:
    """Return each level's top players by points or top teams by wins, including ties.

    ``totals`` is the output of ``aggregate_points_and_wins``.
    """
    is_team = col("aggregation_level") == "team"
    total = when(is_team, col("num_wins")).otherwise(col("total_points")).alias("total")
    candidates = totals.select(
        "aggregation_level", "player_id", "team_id", "season", total
    )
    return filter_to_max(
        materialize(candidates, "totals"), "total", within=["aggregation_level"]
    )


def compute_max_rolling_wins(games: DataFrame, length: int = 90) -> DataFrame:
    """Compute each team's maximum wins in a rolling window of ``length`` games with a result."""
    completed_games = games.filter(
        all_not_null("game_date_est")
        & col("home_team_wins").isin(0, 1)
        & (col("home_team_id") != col("visitor_team_id"))
    ).select(
        "game_id", "game_date_est", "home_team_wins", "home_team_id", "visitor_team_id"
    )
    # A team won if its array index equals home_team_wins (0 = visitor, 1 = home).
    sides = posexplode(array("visitor_team_id", "home_team_id")).alias(
        "side", "team_id"
    )
    team_games = deduplicate_by_max(completed_games, ["game_id"]).select("*", sides)
    win_flag = (col("side") == col("home_team_wins")).cast("int")
    return compute_max_rolling_sum(
        team_games, ["team_id"], ["game_date_est", "game_id"], win_flag, length
    ).select(
        "team_id",
        col("num_rows").alias("num_games"),
        col("best_total").alias("most_wins"),
        col("game_id").alias("end_game_id"),
    )


def find_longest_scoring_streaks(
    game_details: DataFrame, games: DataFrame, above: float = 10
) -> DataFrame:
    """Find each player's longest streak of games over ``above`` points, ignoring missed games."""
    game_dates = (
        games.filter(all_not_null("game_date_est"))
        .groupBy("game_id")
        .agg(F.max("game_date_est").alias("game_date"))
    )
    points = (
        game_details.filter(all_not_null(*BOX_SCORE_KEY, "pts"))
        .groupBy(*BOX_SCORE_KEY)
        .agg(F.max("pts").alias("pts"))
    )
    player_games = join_lookup(
        points, game_dates, ["game_id"], hot_keys_in=game_details
    )
    streaks = longest_streak(
        player_games, ["player_id"], ["game_date", "game_id"], col("pts") > above
    )
    return streaks.withColumnRenamed("num_rows", "num_games")


def aggregate_points_by_prior_class(
    game_details: DataFrame, games: DataFrame, class_history: DataFrame
) -> DataFrame:
    """Aggregate player scoring by season and by the player's prior-season scoring class."""
    seasons = (
        games.filter(all_not_null("season"))
        .groupBy("game_id")
        .agg(F.max("season").alias("season"))
    )
    box_scores = get_box_scores(game_details, "player_name").filter(all_not_null("pts"))
    player_seasons = (
        join_lookup(box_scores, seasons, ["game_id"], hot_keys_in=game_details)
        .groupBy("season", "player_id", "player_name")
        .agg(count("*").alias("appearances"), F.sum("pts").alias("points"))
    )
    classified_seasons = CLASS_HISTORY.look_up(
        player_seasons, class_history, as_of=col("season") - 1
    )
    prior_class = coalesce("scoring_class", lit("unknown")).alias("prior_class")
    return classified_seasons.groupBy("season", prior_class).agg(
        count_distinct("player_id").alias("num_players"),
        F.sum("appearances").alias("num_appearances"),
        (F.sum("points") / F.sum("appearances")).alias("avg_points"),
    )
