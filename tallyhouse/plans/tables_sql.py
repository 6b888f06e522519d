"""DuckDB SQL equivalents of the plans in ``plans.tables``."""


def _key_constraints_sql(table: str, *key_columns: str) -> str:
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    return f"""
    SELECT '{table}' AS table_name, 'not_null' AS rule, count(*) AS rows_checked,
           count(*) FILTER (NOT ({key_not_null})) AS violations
    FROM {table}
    UNION ALL
    SELECT '{table}', 'unique', count(*),
           count(*) FILTER ({key_not_null}) - count(DISTINCT ({", ".join(key_columns)})) FILTER ({key_not_null})
    FROM {table}"""


def _orphan_keys_sql(fact_table: str, join_key: str, dimension_table: str) -> str:
    return f"""
    SELECT '{fact_table}.{join_key}' AS reference, {join_key}::VARCHAR AS missing_key, count(*) AS num_rows
    FROM {fact_table} f
    WHERE {join_key} IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM {dimension_table} d WHERE d.{join_key} = f.{join_key})
    GROUP BY {join_key}"""


CONSTRAINT_AUDIT = f"""
    {_key_constraints_sql("player_seasons", "player_name", "season")}
    UNION ALL {_key_constraints_sql("actor_films", "actorid", "filmid")}
    UNION ALL {_key_constraints_sql("teams", "team_id")}
    UNION ALL {_key_constraints_sql("games", "game_id")}
    UNION ALL {_key_constraints_sql("game_details", "game_id", "player_id")}
    UNION ALL
    SELECT 'game_details', 'domain', count(*),
           count(*) FILTER (start_position NOT IN ('F', 'C', 'G'))
    FROM game_details"""

ORPHAN_KEY_AUDIT = f"""
    {_orphan_keys_sql("web_events", "device_id", "devices")}
    UNION ALL {_orphan_keys_sql("game_details", "game_id", "games")}
    UNION ALL {_orphan_keys_sql("game_details", "team_id", "teams")}
    UNION ALL {_orphan_keys_sql("match_details", "match_id", "matches")}"""

EVENTS_SORTED_EXPORT = """
    SELECT event_date, host, min(place) AS first_position, max(place) AS last_position
    FROM (SELECT event_time::DATE AS event_date, host,
                 row_number() OVER (ORDER BY event_date NULLS FIRST, host NULLS FIRST) AS place
          FROM web_events)
    GROUP BY ALL"""

USER_ROLLUP = """
    SELECT user_id, sum(hits)::BIGINT AS total_hits, max(hits) AS max_device_hits,
           coalesce(list(device_id ORDER BY device_id) FILTER (device_id IS NOT NULL), [])
               AS devices
    FROM (SELECT user_id, device_id, count(*) AS hits FROM web_events GROUP BY ALL)
    WHERE user_id IS NOT NULL GROUP BY user_id"""

_DEVICE_USERS_SQL = """
    SELECT DISTINCT device_id, device_type, user_id
    FROM web_events JOIN devices USING (device_id) WHERE user_id IS NOT NULL"""

DEVICE_ROLLUP = f"""
    SELECT device_id, device_type, list(user_id ORDER BY user_id) AS users, count(*) AS num_users
    FROM ({_DEVICE_USERS_SQL}) GROUP BY ALL"""

DEVICE_USER_PAGES = f"""
    SELECT device_id, device_type, (place + 99) // 100 AS page,
           list(user_id ORDER BY user_id) AS users
    FROM (SELECT *, row_number() OVER (PARTITION BY device_id, device_type ORDER BY user_id) place
          FROM ({_DEVICE_USERS_SQL}))
    GROUP BY ALL"""

VISITOR_PROFILE_UPSERT = """
    SELECT user_id, min(event_time) AS first_seen,
           first(referrer ORDER BY event_time, referrer DESC) AS first_referrer,
           max(event_time) AS last_seen,
           first(url ORDER BY event_time DESC, url DESC) AS last_url,
           first(device_id ORDER BY event_time DESC, url DESC, device_id DESC) AS last_device_id
    FROM web_events WHERE user_id IS NOT NULL AND event_time < DATE '2023-04-01' GROUP BY user_id"""

WAREHOUSE_LOAD_AND_REPORT = """
    WITH details AS (SELECT DISTINCT * FROM match_details),
    medals AS (SELECT DISTINCT * FROM medals_matches_players),
    results AS (SELECT * FROM details SEMI JOIN matches USING (match_id)),
    dashboard AS (
        SELECT count(*) AS hits
        FROM (SELECT coalesce(os_type, 'unknown') AS os, coalesce(device_type, 'unknown') AS device,
                     coalesce(browser_type, 'unknown') AS browser
              FROM web_events JOIN devices USING (device_id))
        GROUP BY GROUPING SETS ((os, device, browser), (os), (device), (browser)))
    SELECT table_name, num_rows, coalesce(total, 0)::BIGINT AS control_total FROM (
        SELECT 'matches_bucketed' AS table_name, count(*) AS num_rows,
               (SELECT count(DISTINCT match_id) FROM results) AS total FROM matches
        UNION ALL SELECT 'match_details_bucketed', count(*),
               (SELECT sum(player_total_kills) FROM results) FROM details
        UNION ALL SELECT 'medals_matches_players_bucketed', count(*),
               (SELECT sum(medal_count) FROM medals JOIN results USING (match_id, player_gamertag))
               FROM medals
        UNION ALL SELECT 'events', count(*), count(event_time)
               FROM web_events LEFT JOIN devices USING (device_id)
        UNION ALL SELECT 'device_hits_dashboard', count(*), sum(hits) FROM dashboard)"""
