"""Plans for the match tables and the reports on players, maps and medals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import matches
from tallyhouse.jobs.matches import BucketedMatchTables
from tallyhouse.plans.parameters import MATCH_DAY
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Warehouse


def matches_day_join(
    spark: SparkSession, data_dir: str, day: date = MATCH_DAY
) -> DataFrame:
    """Read one day's player results from tables partitioned by day and bucketed by match."""
    matches_df, details_df, _ = _read_sources(spark, data_dir)
    tables = BucketedMatchTables(Warehouse.scratch(spark))
    tables.load_by_day(matches_df, details_df)
    return tables.results_on(day)


def matches_plain_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join player results to unbucketed matches, by broadcast if small enough, else by shuffle."""
    matches_df, details_df, _ = _read_sources(spark, data_dir)
    return matches.join_results_unbucketed(matches_df, details_df)


def match_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the bucketed matches, player results and medals without a shuffle."""
    tables = BucketedMatchTables(Warehouse.scratch(spark))
    tables.load(*_read_sources(spark, data_dir))
    return tables.results_with_medals()


def top_player_avg_kills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the player with the highest average kills per match."""
    return matches.get_top_players_by_kills(read_raw(spark, data_dir, "match_details"))


def top_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most played playlist."""
    return matches.top_playlists(read_raw(spark, data_dir, "matches"))


def top_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most played map."""
    return matches.top_maps(read_raw(spark, data_dir, "matches"))


def top_map_per_medal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the map on which each medal is awarded most often."""
    matches_df, _, medals_df = _read_sources(spark, data_dir)
    return matches.get_top_maps_per_medal(matches_df, medals_df)


def match_layout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the player results in five sort orders and compare their sizes on disk."""
    return matches.compare_match_layouts(
        Warehouse.scratch(spark), *_read_sources(spark, data_dir)
    )


def match_dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate matches, players, kills and medals by day, playlist and map for a dashboard."""
    return matches.build_dashboard_extract(*_read_sources(spark, data_dir))


def _read_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("matches", "match_details", "medals_matches_players")
    return [read_raw(spark, data_dir, name) for name in table_names]
