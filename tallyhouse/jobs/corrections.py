"""SCD Type 2 player history that supports retroactive corrections to past seasons.

Each player's validity intervals (``runs``) and corrections are stored in the same row. A batch of
corrections is therefore applied in a single write that contains only the affected players.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.conditions import all_not_null
from tallyhouse.jobs.players import STATE_HISTORY, states
from tallyhouse.operators.dedup import deduplicate_by_max
from tallyhouse.sources.versions import VersionedTable
from tallyhouse.sources.warehouse import Buckets, TableSpec, Warehouse

CORRECTION_FIELDS = ("season", "correction_id", "pts", "is_withdrawn")
RUN_FIELDS = ("start_season", "end_season", "scoring_class", "is_active")

RESTATED_HISTORY = TableSpec(
    "players_history_restated",
    """player_name string,
    runs array<struct<start_season:int, end_season:int, scoring_class:string, is_active:boolean>>,
    corrections array<struct<season:int, correction_id:bigint, pts:float, is_withdrawn:boolean>>,
    restated_on date""",
    key=("player_name",),
    buckets=Buckets(("player_name",)),
)


class RestatedHistory:
    """Player history as of ``season``, built from ``player_seasons`` and applied corrections."""

    def __init__(self, warehouse: Warehouse, player_seasons: DataFrame, season: int):
        self.table = VersionedTable(warehouse, RESTATED_HISTORY)
        self.recorded = player_seasons.select("player_name", "season", "pts")
        self.season = season

    def seed(self) -> None:
        """Write the initial history with no corrections applied."""
        null_columns = dict.fromkeys(("corrections", "restated_on"), lit(None))
        self.table.replace(self._runs(self.recorded).withColumns(null_columns))

    def apply_all(self, corrections: DataFrame) -> None:
        """Apply corrections in daily batches by ``received_on``, oldest first."""
        for (day,) in sorted(corrections.select("received_on").distinct().collect()):
            self.apply(corrections, day)

    def apply(self, corrections: DataFrame, day: date) -> None:
        """Restate the history of players with corrections received on ``day``.

        The highest ``correction_id`` per player and season takes precedence, so this is idempotent.
        """
        self.table.require_base()
        is_applicable = all_not_null("player_name") & (col("season") <= self.season)
        incoming = corrections.filter((col("received_on") == day) & is_applicable)
        self.table.merge(
            incoming.select("player_name", *CORRECTION_FIELDS),
            partial(self._restate, day),
        )

    def read(self) -> DataFrame:
        """Return one row per player and validity interval.

        ``restated_on`` is the last date on which a correction changed the player's intervals.
        """
        runs = self.table.read().select("player_name", inline("runs"), "restated_on")
        return runs.select(
            *(
                "player_name",
                "scoring_class",
                "is_active",
                "start_season",
                "end_season",
            ),
            lit(self.season).alias("current_season"),
            "restated_on",
        )

    def _restate(
        self, day: date, existing: DataFrame, incoming: DataFrame
    ) -> DataFrame:
        key_cols = ["player_name", "season"]
        all_corrections = existing.select(
            "player_name", inline("corrections")
        ).unionByName(incoming)
        latest_corrections = deduplicate_by_max(
            all_corrections, key_cols, by=["correction_id"]
        )
        originals = self.recorded.join(
            incoming.select("player_name"), "player_name", "left_semi"
        )
        # Original rows have a null correction_id, so any correction takes precedence over them.
        seasons = deduplicate_by_max(
            all_corrections.unionByName(originals, allowMissingColumns=True),
            key_cols,
            by=["correction_id", "pts"],
        )
        runs = self._runs(seasons.filter(~col("is_withdrawn").eqNullSafe(True)))
        previous_runs = existing.select(
            "player_name", col("runs").alias("before"), "restated_on"
        )
        is_unchanged = col("runs").eqNullSafe(col("before"))
        return (
            latest_corrections.groupBy("player_name")
            .agg(
                sort_array(collect_list(struct(*CORRECTION_FIELDS))).alias(
                    "corrections"
                )
            )
            .join(runs, "player_name", "left")
            .join(previous_runs, "player_name", "left")
            .withColumn(
                "restated_on", when(is_unchanged, col("restated_on")).otherwise(day)
            )
        )

    def _runs(self, seasons: DataFrame) -> DataFrame:
        history = STATE_HISTORY.build(states(seasons, self.season))
        runs = sort_array(collect_list(struct(*RUN_FIELDS)))
        return history.groupBy("player_name").agg(runs.alias("runs"))
