"""Load the player-game fact table and quarantine box-score rows with null or unmatched keys."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, regexp_extract, when, zeroifnull

from tallyhouse.functions.conditions import all_not_null
from tallyhouse.jobs.games import BOX_SCORE_KEY, deduplicate_details
from tallyhouse.operators.dedup import deduplicate_by_max
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.raw import RAW_SCHEMAS
from tallyhouse.sources.scratch import materialize, release
from tallyhouse.sources.warehouse import TableSpec, Warehouse

GAME_FACTS = TableSpec(
    "fct_game_details",
    """game_id bigint, player_id bigint, game_date date, season int, team_id bigint,
    player_name string, start_position string, is_home boolean, seconds_played int, fgm float,
    fga float, fg3m float, fg3a float, ftm float, fta float, oreb float, dreb float, reb float,
    ast float, stl float, blk float, turnovers float, pf float, pts float, plus_minus float""",
    key=BOX_SCORE_KEY,
    partition_by=("season",),
)
QUARANTINE = TableSpec(
    "game_details_quarantine", f"reason string, {RAW_SCHEMAS['game_details']}"
)


def load_game_facts(
    warehouse: Warehouse, game_details: DataFrame, games: DataFrame
) -> None:
    """Overwrite the fact and quarantine tables, leaving both unchanged if a write fails."""
    game_lookup = games.select("game_id", "game_date_est", "season", "home_team_id")
    game_lookup = materialize(deduplicate_by_max(game_lookup, ["game_id"]), "games")
    unique_details = deduplicate_details(
        game_details.filter(all_not_null(*BOX_SCORE_KEY))
    )
    facts = join_lookup(
        unique_details, game_lookup, ["game_id"], hot_keys_in=game_details
    ).withColumns(
        {
            "game_date": col("game_date_est"),
            "is_home": col("team_id") == col("home_team_id"),
            "seconds_played": seconds_played(col("min_played")),
        }
    )
    reason = (
        when(isnull("game_id"), "game_id is missing")
        .when(isnull("player_id"), "player_id is missing")
        .when(isnull("is_listed"), "the game is not listed")
    )
    known_games = game_lookup.select("game_id", lit(True).alias("is_listed"))
    flagged_details = join_lookup(
        game_details, known_games, ["game_id"], "left"
    ).withColumn("reason", reason)
    warehouse.publish_together(
        partial(warehouse.table(GAME_FACTS).draft, facts),
        partial(
            warehouse.table(QUARANTINE).draft,
            flagged_details.filter(all_not_null("reason")),
        ),
    )
    release(game_lookup)


def seconds_played(playing_time: Column) -> Column:
    """Parse a playing time like ``31`` or ``31:07`` into seconds, or null if it is malformed."""
    minutes, seconds = (
        regexp_extract(
            playing_time, r"\A([0-9]{1,3})(?::([0-5][0-9]))?\z", group
        ).try_cast("int")
        for group in (1, 2)
    )
    return 60 * minutes + zeroifnull(seconds)
