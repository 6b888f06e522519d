"""DuckDB SQL equivalents of the plans in ``plans.matches``."""

_DEDUPLICATED_SOURCES_CTE = """
    details AS (SELECT DISTINCT * FROM match_details),
    medals AS (SELECT DISTINCT * FROM medals_matches_players)"""

MATCHES_PLAIN_JOIN = f"""
    WITH {_DEDUPLICATED_SOURCES_CTE}
    SELECT details.*, is_team_game, playlist_id, completion_date
    FROM details JOIN matches USING (match_id)"""

MATCHES_DAY_JOIN = (
    f"{MATCHES_PLAIN_JOIN} WHERE completion_date::DATE = DATE '2016-01-01'"
)

MATCH_STAR_JOIN = f"""
    WITH {_DEDUPLICATED_SOURCES_CTE}
    SELECT match_id, player_gamertag, medal_id, mapid, map_name, playlist_id, completion_date,
           player_total_kills, player_total_deaths, medal_name, medal_count
    FROM details JOIN matches USING (match_id) LEFT JOIN medals USING (match_id, player_gamertag)"""

TOP_PLAYER_AVG_KILLS = f"""
    WITH {_DEDUPLICATED_SOURCES_CTE}
    SELECT player_gamertag, count(*) AS num_matches, avg(player_total_kills) AS avg_kills
    FROM details WHERE player_total_kills IS NOT NULL GROUP BY player_gamertag
    QUALIFY rank() OVER (ORDER BY avg_kills DESC) = 1"""

TOP_PLAYLIST = """
    SELECT playlist_id, count(*) AS num_matches
    FROM matches WHERE playlist_id IS NOT NULL GROUP BY playlist_id
    QUALIFY rank() OVER (ORDER BY num_matches DESC) = 1"""

TOP_MAP = """
    SELECT mapid, max(map_name) AS map_name, count(*) AS num_matches
    FROM matches WHERE mapid IS NOT NULL GROUP BY mapid
    QUALIFY rank() OVER (ORDER BY num_matches DESC) = 1"""

TOP_MAP_PER_MEDAL = f"""
    WITH {_DEDUPLICATED_SOURCES_CTE}
    SELECT medal_id, max(medal_name) AS medal_name, mapid, max(map_name) AS map_name,
           sum(coalesce(medal_count, 0))::BIGINT AS total_medals
    FROM medals JOIN matches USING (match_id) WHERE mapid IS NOT NULL GROUP BY medal_id, mapid
    QUALIFY rank() OVER (PARTITION BY medal_id ORDER BY total_medals DESC) = 1"""

MATCH_DASHBOARD_EXTRACT = f"""
    WITH {_DEDUPLICATED_SOURCES_CTE},
    per_match AS (
        SELECT completion_date::DATE AS match_date, playlist_id, mapid,
               (SELECT list(player_gamertag) FROM details WHERE match_id = m.match_id) AS tags,
               (SELECT sum(player_total_kills) FROM details WHERE match_id = m.match_id) AS kills,
               (SELECT sum(player_total_deaths) FROM details WHERE match_id = m.match_id) AS deaths,
               (SELECT sum(medal_count) FROM medals WHERE match_id = m.match_id) AS won
        FROM matches m)
    SELECT match_date, playlist_id, mapid, count(*) AS num_matches,
           list_unique(flatten(list(tags)))::BIGINT AS num_players,
           coalesce(sum(kills), 0)::BIGINT AS total_kills,
           coalesce(sum(deaths), 0)::BIGINT AS total_deaths,
           coalesce(sum(won), 0)::BIGINT AS total_medals
    FROM per_match GROUP BY ALL"""
