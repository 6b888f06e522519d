"""Plans for the property graph of players, teams and games."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import graph
from tallyhouse.sources.raw import RAW_SCHEMAS, read_raw
from tallyhouse.sources.warehouse import TableSpec, Warehouse


def team_vertex_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the catalog table of team vertices, storing properties as a string map."""
    warehouse = Warehouse.scratch(spark)
    source = warehouse.table(TableSpec("teams", RAW_SCHEMAS["teams"]))
    target = warehouse.table(graph.TEAM_VERTICES)
    source.replace(read_raw(spark, data_dir, "teams"))
    graph.rebuild_team_vertices(spark, source.register(), target.register())
    return target.read()


def team_vertices_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one vertex per team, with a string identifier and typed JSON properties."""
    return graph.team_vertices(read_raw(spark, data_dir, "teams"))


def player_game_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert one edge per player and game into the edges table."""
    warehouse = Warehouse.scratch(spark)
    graph.load_plays_in(warehouse, read_raw(spark, data_dir, "game_details"))
    return graph.read_plays_in(warehouse)


def player_pair_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build teammate and opponent edges between players who appeared in the same game."""
    return graph.build_named_player_pairs(read_raw(spark, data_dir, "game_details"))


def property_graph_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the full graph, then return vertex and edge counts by type."""
    warehouse = Warehouse.scratch(spark)
    sources = (
        read_raw(spark, data_dir, table) for table in ("teams", "games", "game_details")
    )
    graph.load_graph(warehouse, *sources)
    return graph.summarize_graph(warehouse)


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the teammate graph."""
    return graph.find_teammate_components(read_raw(spark, data_dir, "game_details"))


def player_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's PageRank in the graph of teammates and opponents."""
    return graph.compute_player_pagerank(
        read_raw(spark, data_dir, "game_details"), iterations=10
    )
