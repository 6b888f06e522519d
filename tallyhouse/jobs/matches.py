"""Online game matches: tables bucketed by ``match_id``, and player, map and medal reports.

Duplicate rows in ``match_details`` and the medals data are identical, so ``distinct`` on the key
and the columns a report needs is enough to deduplicate by key.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    inline_outer,
    lit,
    struct,
    to_date,
)

from tallyhouse.functions.conditions import all_not_null
from tallyhouse.operators.grouping import filter_to_max
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.csv_files import read_csv_inferred
from tallyhouse.sources.layout import compare_layouts
from tallyhouse.sources.warehouse import Buckets, Draft, Table, TableSpec, Warehouse

PLAYER_KEY = ["match_id", "player_gamertag"]
PLAYER_TOTALS = ("player_total_kills", "player_total_deaths")
MATCH_FACTS = ("is_team_game", "playlist_id", "completion_date")
MEDAL_FACTS = ("medal_id", "medal_name", "medal_count")
DEFAULT_BUCKETS = 16
SORT_ORDERS = (
    (),
    ("playlist_id",),
    ("mapid",),
    ("playlist_id", "mapid"),
    ("match_id",),
)

MATCHES = TableSpec(
    "matches_bucketed",
    """match_id string, mapid string, map_name string, is_team_game boolean, playlist_id string,
    completion_date timestamp_ntz""",
    key=("match_id",),
)
MATCHES_BY_DAY = TableSpec(
    "matches_by_day",
    f"{MATCHES.columns}, completion_day date",
    key=("match_id",),
    partition_by=("completion_day",),
)
DETAILS = TableSpec(
    "match_details_bucketed",
    "match_id string, player_gamertag string, player_total_kills int, player_total_deaths int",
    key=("match_id", "player_gamertag"),
)
MEDALS = TableSpec(
    "medals_matches_players_bucketed",
    "match_id string, player_gamertag string, medal_id bigint, medal_name string, medal_count int",
    key=("match_id", "player_gamertag", "medal_id"),
)


class BucketedMatchTables:
    """Match tables bucketed identically on ``match_id`` so that they join without a shuffle.

    ``buckets`` only affects writes and should scale with the data: a few buckets per gigabyte of
    the largest table. Reads use the bucket count the tables were written with.
    """

    def __init__(self, warehouse: Warehouse, buckets: int = DEFAULT_BUCKETS):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.matches, self.matches_by_day, self.details, self.medals = (
            warehouse.table(replace(spec, buckets=Buckets(("match_id",), buckets)))
            for spec in (MATCHES, MATCHES_BY_DAY, DETAILS, MEDALS)
        )

    def load(
        self, matches: DataFrame, details: DataFrame, medals: DataFrame | None = None
    ) -> None:
        """Overwrite the matches and details tables, and the medals table if medals are given."""
        self.warehouse.publish_together(*self.drafts(matches, details, medals))

    def drafts(
        self, matches: DataFrame, details: DataFrame, medals: DataFrame | None = None
    ) -> list[Callable[[], Draft]]:
        """Return the deferred writes for ``load``, so callers can publish them with others."""
        df_by_table = {self.matches: matches, self.details: details.distinct()}
        if medals is not None:
            df_by_table[self.medals] = medals.distinct()
        return [partial(table.draft, df) for table, df in df_by_table.items()]

    def load_files(self, matches_path: str, details_path: str) -> None:
        """Overwrite the matches and details tables from CSV files."""
        string_columns = (
            "match_id",
            "mapid",
            "map_name",
            "playlist_id",
            "player_gamertag",
        )
        self.load(
            read_csv_inferred(self.spark, matches_path, text_columns=string_columns),
            read_csv_inferred(self.spark, details_path, text_columns=string_columns),
        )

    def load_by_day(self, matches: DataFrame, details: DataFrame) -> None:
        """Overwrite the date-partitioned matches table and the details table for ``results_on``."""
        dated_matches = matches.withColumn("completion_day", to_date("completion_date"))
        self.warehouse.publish_together(
            partial(self.matches_by_day.draft, dated_matches),
            partial(self.details.draft, details.distinct()),
        )

    def results(self) -> DataFrame:
        """Return player results joined to matches, with the match date as string column ``ds``."""
        results = self._results_in(self.matches.read())
        return results.withColumn("ds", to_date("completion_date").cast("string"))

    def results_on(self, day: date) -> DataFrame:
        """Return player results for ``day``, reading only that day's partition of matches."""
        return self._results_in(
            self.matches_by_day.read().filter(col("completion_day") == day)
        )

    def results_with_medals(self) -> DataFrame:
        """Return one row per player result and medal type, with player totals repeated on each.

        A result with no medals gets one row with null medal columns. Joining on match and player
        would shuffle, because the tables are bucketed by match only. A union followed by a
        group-by on both columns preserves the bucketing.
        """

        def read_as_struct(
            table: Table, struct_name: str, columns: tuple[str, ...]
        ) -> DataFrame:
            # Spark's union only preserves bucketing if the key columns are renamed.
            return (
                table.read()
                .select(*PLAYER_KEY, struct(*columns))
                .toDF("match", "tag", struct_name)
            )

        player_results = (
            read_as_struct(self.details, "totals", PLAYER_TOTALS)
            .unionByName(
                read_as_struct(self.medals, "medal", MEDAL_FACTS),
                allowMissingColumns=True,
            )
            .groupBy("match", "tag")
            .agg(F.max("totals"), collect_list("medal"))
            .toDF(*PLAYER_KEY, "totals", "medals")
            .filter(all_not_null("totals"))
        )
        return (
            player_results.join(self.matches.read().hint("merge"), "match_id")
            .select("*", "totals.*", inline_outer("medals"))
            .select(
                *PLAYER_KEY,
                "medal_id",
                "mapid",
                "map_name",
                "playlist_id",
                "completion_date",
                *PLAYER_TOTALS,
                "medal_name",
                "medal_count",
            )
        )

    def _results_in(self, matches: DataFrame) -> DataFrame:
        joined = self.details.read().join(matches.hint("merge"), "match_id")
        return joined.select(*PLAYER_KEY, *PLAYER_TOTALS, *MATCH_FACTS)


def join_results_unbucketed(matches: DataFrame, details: DataFrame) -> DataFrame:
    """Join player results to matches directly from the raw tables.

    Bucketing pays off over repeated joins; this is cheaper for a single join.
    """
    match_facts = matches.select("match_id", *MATCH_FACTS)
    return join_lookup(
        details.distinct(), match_facts, ["match_id"], hot_keys_in=details
    )


def get_top_players_by_kills(details: DataFrame) -> DataFrame:
    """Return the players with the highest average kills per match."""
    kills = details.filter(all_not_null("player_total_kills")).select(
        *PLAYER_KEY, "player_total_kills"
    )
    averages = (
        kills.distinct()
        .groupBy("player_gamertag")
        .agg(
            count("*").alias("num_matches"),
            avg("player_total_kills").alias("avg_kills"),
        )
    )
    return filter_to_max(averages, "avg_kills")


def top_playlists(matches: DataFrame) -> DataFrame:
    """Return the playlists with the most matches."""
    playlist_matches = matches.filter(all_not_null("playlist_id"))
    counts = playlist_matches.groupBy("playlist_id").agg(
        count("*").alias("num_matches")
    )
    return filter_to_max(counts, "num_matches")


def top_maps(matches: DataFrame) -> DataFrame:
    """Return the most played maps, grouped by ID because names can be null or non-unique."""
    counts = (
        matches.filter(all_not_null("mapid"))
        .groupBy("mapid")
        .agg(F.max("map_name").alias("map_name"), count("*").alias("num_matches"))
    )
    return filter_to_max(counts, "num_matches")


def get_top_maps_per_medal(matches: DataFrame, medals: DataFrame) -> DataFrame:
    """Return the maps on which each medal was won most often."""
    maps = matches.filter(all_not_null("mapid")).select("match_id", "mapid", "map_name")
    # Pre-aggregate with the names as grouping keys: max() on strings would sort the full input.
    totals = (
        join_lookup(medals.distinct(), maps, ["match_id"], hot_keys_in=medals)
        .groupBy("medal_id", "medal_name", "mapid", "map_name")
        .agg(_total("medal_count").alias("won"))
        .groupBy("medal_id", "mapid")
        .agg(
            F.max("medal_name").alias("medal_name"),
            F.max("map_name").alias("map_name"),
            F.sum("won").alias("total_medals"),
        )
        .select("medal_id", "medal_name", "mapid", "map_name", "total_medals")
    )
    return filter_to_max(totals, "total_medals", within=["medal_id"])


def build_dashboard_extract(
    matches: DataFrame, details: DataFrame, medals: DataFrame
) -> DataFrame:
    """Aggregate matches, players, kills, deaths and medals by day, playlist and map.

    Medals are summed per match and unioned with the player rows, which avoids a join fan-out that
    would inflate kills and deaths.
    """
    group_columns = ["match_date", "playlist_id", "mapid"]
    match_dimensions = matches.withColumn(
        "match_date", to_date("completion_date")
    ).select("match_id", *group_columns)
    match_medals = _aggregate_medals(medals, ["match_id"])
    match_rows = match_dimensions.join(match_medals, "match_id", "left").withColumn(
        "is_match", lit(True)
    )
    player_rows = join_lookup(
        details.distinct(), match_dimensions, ["match_id"], hot_keys_in=details
    )
    return (
        match_rows.unionByName(player_rows, allowMissingColumns=True)
        .groupBy(*group_columns)
        .agg(
            count("is_match").alias("num_matches"),
            count_distinct("player_gamertag").alias("num_players"),
            _total("player_total_kills").alias("total_kills"),
            _total("player_total_deaths").alias("total_deaths"),
            _total("medal_count").alias("total_medals"),
        )
    )


def compare_match_layouts(
    warehouse: Warehouse, matches: DataFrame, details: DataFrame, medals: DataFrame
) -> DataFrame:
    """Write player results in each of ``SORT_ORDERS``; return the sizes, flagging the smallest."""
    results = details.distinct().join(
        _aggregate_medals(medals, PLAYER_KEY), PLAYER_KEY, "left"
    )
    joined = join_lookup(results, matches, ["match_id"], hot_keys_in=details)
    tables = {}
    for sort_order in SORT_ORDERS:
        label = ",".join(sort_order) or "unsorted"
        table_name = f"match_results_{label.replace(',', '_')}"
        tables[label] = warehouse.table(
            TableSpec(table_name, joined.schema.toDDL(), sort_by=sort_order)
        )
    sizes = compare_layouts(joined, ["match_id"], tables)
    min_size = sizes.agg(F.min("size_bytes")).scalar()
    return sizes.withColumn("is_smallest", col("size_bytes") == min_size)


def _aggregate_medals(medals: DataFrame, keys: list[str]) -> DataFrame:
    deduplicated = medals.select(*MEDALS.key, "medal_count").distinct()
    return deduplicated.groupBy(*keys).agg(F.sum("medal_count").alias("medal_count"))


def _total(column: str) -> Column:
    return coalesce(F.sum(column), lit(0))
