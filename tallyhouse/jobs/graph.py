"""Property graph of players, teams and games, stored as a vertex table and an edge table."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    from_json,
    lit,
    stack,
    when,
)

from tallyhouse.functions.conditions import all_not_null
from tallyhouse.functions.text import json_object, string_map
from tallyhouse.jobs.games import BOX_SCORE_KEY, get_box_scores
from tallyhouse.operators.audits import Constraints
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.cooccurrence import (
    compute_centrality,
    generate_member_pairs,
    build_spanning_edges,
)
from tallyhouse.operators.dedup import deduplicate_by_max, deduplicate_by_min
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.catalog import overwrite_table
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.versions import VersionedTable
from tallyhouse.sources.warehouse import Draft, Table, TableSpec, Warehouse

# An edge endpoint as (ID column name, vertex type).
EdgeEndpoint = tuple[str, str]

VERTEX_TYPES = ("player", "team", "game")
EDGE_TYPES = ("plays_against", "shares_team", "plays_in", "plays_on")
TEAM_PROPERTIES = ("abbreviation", "nickname", "city", "arena", "year_founded")
GAME_PROPERTIES = (
    "home_team_wins",
    "season",
    "game_date_est",
    "home_team_id",
    "visitor_team_id",
)
PLAYS_IN_PROPERTIES = ("start_position", "pts", "team_id", "team_abbreviation")
PAIR_PROPERTIES = ("num_games", "left_points", "right_points")

VERTICES = TableSpec(
    "vertices",
    "identifier string, type string, properties string",
    key=("identifier", "type"),
    partition_by=("type",),
)
EDGES = TableSpec(
    "edges",
    """subject_identifier string, subject_type string, object_identifier string,
    object_type string, edge_type string, properties string""",
    key=(
        "subject_identifier",
        "subject_type",
        "object_identifier",
        "object_type",
        "edge_type",
    ),
    partition_by=("edge_type",),
)
TEAM_VERTICES = TableSpec(
    "team_vertices",
    "identifier bigint, type string, properties map<string, string>",
    key=("identifier",),
)

VERTEX_CONSTRAINTS = Constraints(VERTICES.key, {"type": VERTEX_TYPES})
EDGE_CONSTRAINTS = Constraints(
    EDGES.key,
    {
        "subject_type": VERTEX_TYPES,
        "object_type": VERTEX_TYPES,
        "edge_type": EDGE_TYPES,
    },
)


def appearances(game_details: DataFrame) -> DataFrame:
    """Return one box-score row per player and game as input for the graph."""
    return get_box_scores(
        game_details, "team_id", "team_abbreviation", "start_position"
    )


def build_team_map_vertices(teams: DataFrame) -> DataFrame:
    """Build one vertex per team ID, with its properties as a string map."""
    return _deduplicate_teams(teams).select(
        col("team_id").alias("identifier"),
        lit("team").alias("type"),
        string_map(*TEAM_PROPERTIES).alias("properties"),
    )


def rebuild_team_vertices(
    spark: SparkSession, source_table: str, target_table: str
) -> None:
    """Overwrite a catalog table with ``build_team_map_vertices`` applied to ``source_table``."""
    overwrite_table(build_team_map_vertices(spark.table(source_table)), target_table)


def team_vertices(teams: DataFrame) -> DataFrame:
    """Build one vertex per non-null team ID, with its properties as both JSON and columns."""
    return _build_vertices(
        _deduplicate_teams(teams.filter(all_not_null("team_id"))),
        "team",
        *TEAM_PROPERTIES,
    )


def build_game_vertices(games: DataFrame) -> DataFrame:
    """Build one vertex per game, preferring rows with a result when deduplicating."""
    unique_games = deduplicate_by_max(
        games.select("game_id", *GAME_PROPERTIES), ["game_id"]
    )
    return _build_vertices(
        unique_games.filter(all_not_null("game_id")), "game", *GAME_PROPERTIES
    )


def build_player_vertices(game_details: DataFrame) -> DataFrame:
    """Build one vertex per non-null player ID."""
    return _build_vertices(get_player_names(game_details), "player", "player_name")


def get_player_names(game_details: DataFrame) -> DataFrame:
    """Return the lexicographically greatest name for each non-null player ID."""
    names = game_details.filter(all_not_null("player_id")).select(
        "player_id", "player_name"
    )
    return deduplicate_by_max(names.distinct(), ["player_id"])


def build_plays_in_edges(player_games: DataFrame) -> DataFrame:
    """Build a player-to-game edge for each row returned by ``appearances``."""
    edges = player_games.withColumn("edge_type", lit("plays_in"))
    return _edges(
        edges, ("player_id", "player"), ("game_id", "game"), *PLAYS_IN_PROPERTIES
    )


def build_plays_on_edges(player_games: DataFrame) -> DataFrame:
    """Build an edge from each player to each team they appeared for."""
    edges = (
        player_games.filter(all_not_null("team_id"))
        .groupBy("player_id", "team_id")
        .agg(count("*").alias("num_games"), lit("plays_on").alias("edge_type"))
    )
    return _edges(edges, ("player_id", "player"), ("team_id", "team"), "num_games")


def build_player_pairs(player_games: DataFrame) -> DataFrame:
    """Aggregate shared games and points per player pair, separately as teammates and opponents."""
    rosters = player_games.select(*BOX_SCORE_KEY, "team_abbreviation", "pts")
    same_team = col("left.team_abbreviation") == col("right.team_abbreviation")
    return (
        generate_member_pairs(rosters, "game_id", "player_id")
        .groupBy(
            col("left.player_id").alias("left_player_id"),
            col("right.player_id").alias("right_player_id"),
            when(same_team, "shares_team")
            .otherwise("plays_against")
            .alias("edge_type"),
        )
        .agg(
            count("*").alias("num_games"),
            F.sum("left.pts").alias("left_points"),
            F.sum("right.pts").alias("right_points"),
        )
    )


def build_named_player_pairs(game_details: DataFrame) -> DataFrame:
    """Return ``build_player_pairs`` with names, joined last to keep them out of the pair shuffle."""
    player_games = materialize(appearances(game_details), "appearances")
    pairs = build_player_pairs(player_games)
    names = materialize(get_player_names(game_details), "names")
    endpoint_columns = []
    for side in ("left", "right"):
        id_column = f"{side}_player_id"
        name_column = f"{side}_player_name"
        hot_key_source = player_games.select(col("player_id").alias(id_column))
        pairs = join_lookup(
            pairs,
            names.toDF(id_column, name_column),
            [id_column],
            hot_keys_in=hot_key_source,
        )
        endpoint_columns += [id_column, name_column]
    return pairs.select(*endpoint_columns, "edge_type", *PAIR_PROPERTIES)


def load_plays_in(warehouse: Warehouse, game_details: DataFrame) -> None:
    """Upsert ``plays_in`` edges for the given box scores, writing only new or changed edges."""
    VersionedTable(warehouse, EDGES).upsert(
        build_plays_in_edges(appearances(game_details))
    )


def read_plays_in(warehouse: Warehouse) -> DataFrame:
    """Read the stored ``plays_in`` edges and parse their properties into columns."""
    properties_schema = (
        "start_position string, pts float, team_id bigint, team_abbreviation string"
    )
    edges = (
        VersionedTable(warehouse, EDGES).read().filter(col("edge_type") == "plays_in")
    )
    return edges.withColumn(
        "parsed", from_json("properties", properties_schema)
    ).select(*edges.columns, "parsed.*")


def load_graph(
    warehouse: Warehouse, teams: DataFrame, games: DataFrame, game_details: DataFrame
) -> None:
    """Build the full graph and overwrite the vertex and edge tables."""
    player_games = materialize(appearances(game_details), "appearances")
    pair_endpoints = ("left_player_id", "player"), ("right_player_id", "player")
    pair_edges = _edges(
        build_player_pairs(player_games), *pair_endpoints, *PAIR_PROPERTIES
    )
    write_graph(
        warehouse,
        _union_parts(
            VERTICES,
            team_vertices(teams),
            build_game_vertices(games),
            build_player_vertices(game_details),
        ),
        _union_parts(
            EDGES,
            build_plays_in_edges(player_games),
            build_plays_on_edges(player_games),
            pair_edges,
        ),
    )


def write_graph(warehouse: Warehouse, vertices: DataFrame, edges: DataFrame) -> None:
    """Overwrite both tables, or neither if there are null keys, duplicate keys or unknown types.

    Rows are written once to a staging location, and validation reads back only the key columns.
    """

    def stage_and_validate(
        table: Table | VersionedTable, df: DataFrame, constraints: Constraints
    ) -> Draft:
        draft = table.draft(df)
        constraints.enforce(draft.read(), table.spec.name)
        return draft

    warehouse.publish_together(
        partial(
            stage_and_validate, warehouse.table(VERTICES), vertices, VERTEX_CONSTRAINTS
        ),
        partial(
            stage_and_validate,
            VersionedTable(warehouse, EDGES),
            edges,
            EDGE_CONSTRAINTS,
        ),
    )


def summarize_graph(warehouse: Warehouse) -> DataFrame:
    """Count stored rows and dangling edges (those referencing a missing vertex) by type.

    Distinct endpoints are looked up first, so the edges join only to the few missing ones.
    """
    vertices = warehouse.table(VERTICES).read()
    edges = VersionedTable(warehouse, EDGES).read()
    endpoint_keys = {
        role: [f"{role}_identifier", f"{role}_type"] for role in ("subject", "object")
    }
    endpoints = edges.select(
        stack(lit(2), *endpoint_keys["subject"], *endpoint_keys["object"])
    ).toDF(*VERTICES.key)
    missing = endpoints.distinct().join(vertices, list(VERTICES.key), "left_anti")
    missing = materialize(missing.withColumn("is_missing", lit(True)), "missing-ends")
    flagged_edges = edges.select(*EDGES.key)
    for role, join_keys in endpoint_keys.items():
        flagged_edges = join_lookup(
            flagged_edges,
            missing.toDF(*join_keys, role),
            join_keys,
            "left",
            hot_keys_in=edges,
        )
    combined = vertices.select(lit(VERTICES.name), "type", lit(False)).union(
        flagged_edges.select(lit(EDGES.name), "edge_type", coalesce(*endpoint_keys))
    )
    return (
        combined.toDF("table_name", "type", "dangling")
        .groupBy("table_name", "type")
        .agg(count("*").alias("num_rows"), count_if("dangling").alias("num_dangling"))
    )


def find_teammate_components(game_details: DataFrame) -> DataFrame:
    """Find the connected components of the teammate graph."""
    columns = ("game_id", "team_id", "player_id")
    lineups = game_details.filter(all_not_null(*columns)).select(*columns)
    edges = build_spanning_edges(lineups, ["game_id", "team_id"], "player_id")
    return connected_components(edges).withColumnRenamed("node", "player_id")


def compute_player_pagerank(game_details: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each player's PageRank in the game co-occurrence graph."""
    rosters = (
        game_details.filter(all_not_null(*BOX_SCORE_KEY))
        .select(*BOX_SCORE_KEY)
        .distinct()
    )
    return compute_centrality(rosters, "game_id", "player_id", iterations)


def _deduplicate_teams(teams: DataFrame) -> DataFrame:
    """Keep the full row with the lowest export line number for each team."""
    unique_teams = deduplicate_by_min(teams, ["team_id"], by=["line_no"])
    return unique_teams.withColumnRenamed("yearfounded", "year_founded")


def _build_vertices(df: DataFrame, vertex_type: str, *properties: str) -> DataFrame:
    return df.select(
        col(f"{vertex_type}_id").cast("string").alias("identifier"),
        lit(vertex_type).alias("type"),
        json_object(*properties).alias("properties"),
        *properties,
    )


def _edges(
    df: DataFrame, source: EdgeEndpoint, target: EdgeEndpoint, *properties: str
) -> DataFrame:
    def build_endpoint_columns(
        role: str, id_column: str, vertex_type: str
    ) -> tuple[Column, Column]:
        identifier = col(id_column).cast("string").alias(f"{role}_identifier")
        return identifier, lit(vertex_type).alias(f"{role}_type")

    return df.select(
        *build_endpoint_columns("subject", *source),
        *build_endpoint_columns("object", *target),
        "edge_type",
        json_object(*properties).alias("properties"),
        *properties,
    )


def _union_parts(spec: TableSpec, *dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, (df.select(*spec.key, "properties") for df in dfs))
