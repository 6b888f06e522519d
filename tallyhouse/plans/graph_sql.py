"""DuckDB SQL equivalents of the plans in ``plans.graph``."""

from tallyhouse.plans.games_sql import deduplicated_details_cte

_DEDUPLICATED_DETAILS_CTE = deduplicated_details_cte(
    "team_id DESC, team_abbreviation DESC, start_position DESC"
)

_DEDUPLICATED_TEAMS_CTE = """
    first_lines AS (
        SELECT *, yearfounded AS year_founded FROM teams
        QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY line_no) = 1)"""

_PLAYER_PAIRS_CTE = """
    pairs AS (
        SELECT l.player_id AS left_player_id, r.player_id AS right_player_id,
               if(l.team_abbreviation = r.team_abbreviation, 'shares_team', 'plays_against')
                   AS edge_type,
               count(*) AS num_games, sum(l.pts) AS left_points, sum(r.pts) AS right_points
        FROM counted l JOIN counted r ON l.game_id = r.game_id AND l.player_id > r.player_id
        GROUP BY ALL)"""

TEAM_VERTEX_JOB = f"""
    WITH {_DEDUPLICATED_TEAMS_CTE}
    SELECT team_id AS identifier, 'team' AS type,
           MAP {{'abbreviation': abbreviation, 'nickname': nickname, 'city': city, 'arena': arena,
                'year_founded': year_founded::VARCHAR}} AS properties
    FROM first_lines"""

TEAM_VERTICES_JSON = f"""
    WITH {_DEDUPLICATED_TEAMS_CTE}
    SELECT team_id::VARCHAR AS identifier, 'team' AS type,
           to_json(struct_pack(abbreviation, nickname, city, arena, year_founded))::VARCHAR
               AS properties,
           abbreviation, nickname, city, arena, year_founded
    FROM first_lines WHERE team_id IS NOT NULL"""

PLAYER_GAME_EDGES = f"""
    WITH {_DEDUPLICATED_DETAILS_CTE}
    SELECT player_id::VARCHAR AS subject_identifier, 'player' AS subject_type,
           game_id::VARCHAR AS object_identifier, 'game' AS object_type, 'plays_in' AS edge_type,
           to_json(struct_pack(start_position, pts, team_id, team_abbreviation))::VARCHAR
               AS properties,
           start_position, pts, team_id, team_abbreviation
    FROM counted"""

PLAYER_PAIR_EDGES = f"""
    WITH {_DEDUPLICATED_DETAILS_CTE}, {_PLAYER_PAIRS_CTE},
    spellings AS (SELECT player_id, max(player_name) AS player_name FROM game_details GROUP BY ALL)
    SELECT left_player_id, l.player_name AS left_player_name,
           right_player_id, r.player_name AS right_player_name,
           edge_type, num_games, left_points, right_points
    FROM pairs
    JOIN spellings l ON l.player_id = left_player_id
    JOIN spellings r ON r.player_id = right_player_id"""

PROPERTY_GRAPH_LOAD = f"""
    WITH {_DEDUPLICATED_DETAILS_CTE}, {_PLAYER_PAIRS_CTE},
    vertices AS (
        SELECT * FROM (
            SELECT team_id AS id, 'team' AS type FROM teams
            UNION SELECT game_id, 'game' FROM games
            UNION SELECT player_id, 'player' FROM game_details)
        WHERE id IS NOT NULL),
    edges AS (
        SELECT player_id, game_id AS id, 'game' AS type, 'plays_in' AS edge_type FROM counted
        UNION SELECT player_id, team_id, 'team', 'plays_on' FROM counted WHERE team_id IS NOT NULL
        UNION SELECT left_player_id, right_player_id, 'player', edge_type FROM pairs)
    SELECT 'vertices' AS table_name, type, count(*) AS num_rows, 0::BIGINT AS num_dangling
    FROM vertices GROUP BY type
    UNION ALL
    SELECT 'edges', edge_type, count(*), count(*) - count(v.id)
    FROM edges e LEFT JOIN vertices v ON v.id = e.id AND v.type = e.type GROUP BY edge_type"""

TEAMMATE_COMPONENTS = """
    WITH RECURSIVE links AS (
        SELECT DISTINCT l.player_id AS a, r.player_id AS b
        FROM game_details l JOIN game_details r USING (game_id, team_id)
        WHERE l.player_id IS NOT NULL AND r.player_id IS NOT NULL),
    reached AS (
        SELECT a AS origin, a AS player_id FROM links GROUP BY a HAVING min(b) = a
        UNION
        SELECT origin, b FROM reached JOIN links ON a = player_id),
    labels AS (SELECT player_id, min(origin) AS component_id FROM reached GROUP BY ALL)
    SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels"""

_PAGE_RANK_ITERATIONS_CTE = ", ".join(
    f"""scores_{iteration + 1} AS MATERIALIZED (
        SELECT b AS player_id, 0.15 / count(*) OVER () + 0.85 * sum(score * share) AS score
        FROM links JOIN scores_{iteration} ON player_id = a GROUP BY b)"""
    for iteration in range(10)
)

PLAYER_INFLUENCE_RANK = f"""
    WITH rosters AS (SELECT DISTINCT game_id, player_id FROM game_details),
    links AS MATERIALIZED (
        SELECT l.player_id AS a, r.player_id AS b,
               count(*) / sum(count(*)) OVER (PARTITION BY l.player_id) AS share
        FROM rosters l JOIN rosters r ON l.game_id = r.game_id AND l.player_id <> r.player_id
        GROUP BY l.player_id, r.player_id),
    scores_0 AS MATERIALIZED (
        SELECT a AS player_id, count(*) AS num_links, 1 / count(*) OVER () AS score
        FROM links GROUP BY a),
    {_PAGE_RANK_ITERATIONS_CTE}
    SELECT player_id, num_links, scores_10.score FROM scores_0 JOIN scores_10 USING (player_id)"""
