"""DuckDB SQL equivalents of the plans in ``plans.games``."""

from tallyhouse.plans.dimensions_sql import scoring_class


def deduplicated_details_cte(tie_breakers: str) -> str:
    return f"""
    counted AS (
        SELECT * FROM game_details WHERE game_id IS NOT NULL AND player_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY game_id, player_id ORDER BY pts DESC, {tie_breakers}) = 1)"""


GAME_DETAILS_DEDUP = """
    SELECT * FROM game_details
    QUALIFY row_number() OVER (
        PARTITION BY game_id, player_id
        ORDER BY pts DESC, team_id DESC, team_abbreviation DESC, team_city DESC, player_name DESC,
                 nickname DESC, start_position DESC, comment_text DESC, min_played DESC, fgm DESC,
                 fga DESC, fg_pct DESC, fg3m DESC, fg3a DESC, fg3_pct DESC, ftm DESC, fta DESC,
                 ft_pct DESC, oreb DESC, dreb DESC, reb DESC, ast DESC, stl DESC, blk DESC,
                 turnovers DESC, pf DESC, plus_minus DESC) = 1"""

GAME_FACT_LOAD = f"""
    WITH listed AS (
        SELECT game_id, game_date_est, season, home_team_id FROM games
        QUALIFY row_number() OVER (
            PARTITION BY game_id ORDER BY game_date_est DESC, season DESC, home_team_id DESC) = 1)
    SELECT game_id, player_id, game_date_est AS game_date, season, team_id, player_name,
           start_position, team_id = home_team_id AS is_home,
           CASE WHEN regexp_full_match(min_played, '[0-9]{{1,3}}(:[0-5][0-9])?')
                THEN 60 * string_split(min_played, ':')[1]::INTEGER
                     + coalesce(string_split(min_played, ':')[2]::INTEGER, 0) END AS seconds_played,
           fgm, fga, fg3m, fg3a, ftm, fta, oreb, dreb, reb, ast, stl, blk, turnovers, pf, pts,
           plus_minus
    FROM ({GAME_DETAILS_DEDUP}) JOIN listed USING (game_id) WHERE player_id IS NOT NULL"""

GAME_GROUPING_SETS = f"""
    WITH {deduplicated_details_cte("team_id DESC")},
    results AS (
        SELECT * FROM games
        QUALIFY row_number() OVER (
            PARTITION BY game_id
            ORDER BY home_team_wins DESC, season DESC, home_team_id DESC, visitor_team_id DESC) = 1)
    SELECT CASE WHEN grouping(player_id) = 1 THEN 'team'
                WHEN grouping(team_id) = 1 THEN 'player_season'
                ELSE 'player_team' END AS aggregation_level,
           player_id, team_id, season,
           sum(coalesce(pts, 0)) AS total_points,
           count(DISTINCT game_id) AS num_games,
           count(DISTINCT game_id) FILTER (
               team_id = home_team_id AND home_team_wins = 1
               OR team_id = visitor_team_id AND home_team_wins = 0) AS num_wins
    FROM counted JOIN results USING (game_id)
    WHERE team_id IS NOT NULL
    GROUP BY GROUPING SETS ((player_id, team_id), (player_id, season), (team_id))"""

GAME_LEADERS = f"""
    SELECT aggregation_level, player_id, team_id, season,
           if(aggregation_level = 'team', num_wins, total_points) AS total
    FROM ({GAME_GROUPING_SETS})
    QUALIFY rank() OVER (PARTITION BY aggregation_level ORDER BY total DESC) = 1"""

TEAM_BEST_90_GAME_STRETCH = """
    WITH decided AS (
        SELECT * FROM games
        WHERE game_date_est IS NOT NULL AND home_team_wins IN (0, 1)
          AND home_team_id <> visitor_team_id
        QUALIFY row_number() OVER (
            PARTITION BY game_id
            ORDER BY game_date_est DESC, home_team_wins DESC, home_team_id DESC,
                     visitor_team_id DESC) = 1),
    sides AS (
        SELECT home_team_id AS team_id, game_date_est, game_id, home_team_wins AS won FROM decided
        UNION ALL
        SELECT visitor_team_id, game_date_est, game_id, 1 - home_team_wins FROM decided),
    stretches AS (
        SELECT *, sum(won) OVER (
            PARTITION BY team_id ORDER BY game_date_est, game_id ROWS 89 PRECEDING) AS wins
        FROM sides)
    SELECT team_id, count(*) AS num_games, max(wins)::BIGINT AS most_wins,
           first(game_id ORDER BY wins DESC, game_date_est, game_id) AS end_game_id
    FROM stretches GROUP BY team_id"""

PLAYER_SCORING_STREAK = """
    WITH dates AS (SELECT game_id, max(game_date_est) AS game_date FROM games GROUP BY ALL),
    played AS (
        SELECT player_id, game_id, game_date, max(pts) > 10 AS scored
        FROM game_details JOIN dates USING (game_id)
        WHERE player_id IS NOT NULL AND pts IS NOT NULL AND game_date IS NOT NULL
        GROUP BY ALL),
    runs AS (
        SELECT player_id, scored, count(*) AS games
        FROM (SELECT *,
                  row_number() OVER (PARTITION BY player_id ORDER BY game_date, game_id)
                - row_number() OVER (PARTITION BY player_id, scored ORDER BY game_date, game_id)
                  AS run
              FROM played)
        GROUP BY player_id, scored, run)
    SELECT player_id, sum(games)::BIGINT AS num_games, max(if(scored, games, 0)) AS longest_streak
    FROM runs GROUP BY player_id"""

SCD_POINT_IN_TIME_POINTS = f"""
    WITH {deduplicated_details_cte("player_name DESC")},
    seasons AS (SELECT game_id, max(season) AS season FROM games GROUP BY ALL),
    classes AS (
        SELECT player_name, season, {scoring_class("max(pts)")} AS scoring_class
        FROM player_seasons GROUP BY player_name, season),
    scored AS (
        SELECT * FROM counted JOIN seasons USING (game_id)
        WHERE pts IS NOT NULL AND season IS NOT NULL)
    SELECT s.season, coalesce(c.scoring_class, 'unknown') AS prior_class,
           count(DISTINCT player_id) AS num_players, count(*) AS num_appearances,
           avg(pts) AS avg_points
    FROM scored s ASOF LEFT JOIN classes c ON s.player_name = c.player_name AND s.season > c.season
    GROUP BY ALL"""
