"""Data quality checks to run on raw tables before loading them."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.operators.audits import Constraints, find_orphan_keys

ReadTable = Callable[[str], DataFrame]

CONSTRAINTS = {
    "player_seasons": Constraints(("player_name", "season")),
    "actor_films": Constraints(("actorid", "filmid")),
    "teams": Constraints(("team_id",)),
    "games": Constraints(("game_id",)),
    "game_details": Constraints(
        ("game_id", "player_id"), {"start_position": ("F", "C", "G")}
    ),
}
# Each entry is (referencing table, join key, referenced table).
FOREIGN_KEYS = (
    ("web_events", "device_id", "devices"),
    ("game_details", "game_id", "games"),
    ("game_details", "team_id", "teams"),
    ("match_details", "match_id", "matches"),
)


def count_constraint_violations(read_table: ReadTable) -> DataFrame:
    """Count the violating rows for each table and constraint."""
    violation_dfs = (
        constraints.audit(read_table(table)).select(lit(table).alias("table_name"), "*")
        for table, constraints in CONSTRAINTS.items()
    )
    return reduce(DataFrame.unionByName, violation_dfs)


def find_orphaned_keys(read_table: ReadTable) -> DataFrame:
    """Find foreign keys with no matching dimension row, which inner joins would silently drop."""
    orphan_dfs = (
        find_orphan_keys(
            read_table(fact_table), read_table(dim_table), join_key
        ).select(
            lit(f"{fact_table}.{join_key}").alias("reference"),
            col(join_key).cast("string").alias("missing_key"),
            "num_rows",
        )
        for fact_table, join_key, dim_table in FOREIGN_KEYS
    )
    return reduce(DataFrame.unionByName, orphan_dfs)
