"""DuckDB reference queries for ``plans.dimensions``."""


def scoring_class(points_expr: str) -> str:
    return f"""CASE WHEN {points_expr} > 20 THEN 'star' WHEN {points_expr} > 15 THEN 'good'
                    WHEN {points_expr} > 10 THEN 'average' ELSE 'bad' END"""


def _runs(source_table: str, keys: str, period_col: str, tracked_cols: str) -> str:
    """Build a gaps-and-islands CTE that groups consecutive rows with equal tracked values.

    Within an island, the row numbers per key and per (key, tracked values) differ by a constant.
    """
    return f"""
    runs AS (
        SELECT {keys}, {tracked_cols}, min({period_col}) AS run_start, max({period_col}) AS run_end,
               count(*) AS run_length
        FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {period_col})
                      - row_number() OVER (PARTITION BY {keys}, {tracked_cols} ORDER BY {period_col}) AS run
              FROM {source_table})
        GROUP BY {keys}, {tracked_cols}, run)"""


_STATIC_COLUMN_EXPRS = ", ".join(
    f"first({name} ORDER BY season) FILTER ({name} IS NOT NULL) AS {name}"
    for name in (
        "height",
        "college",
        "country",
        "draft_year",
        "draft_round",
        "draft_number",
    )
)

_PLAYERS_CTE = f"""
    played AS (
        SELECT * FROM player_seasons WHERE season <= 2022
        QUALIFY row_number() OVER (
            PARTITION BY player_name, season
            ORDER BY pts DESC, ast DESC, reb DESC, weight DESC, height DESC, college DESC,
                     country DESC, draft_year DESC, draft_round DESC, draft_number DESC) = 1),
    players AS (
        SELECT player_name, {_STATIC_COLUMN_EXPRS},
               list(struct_pack(season, pts, ast, reb, weight) ORDER BY season) AS seasons,
               {scoring_class("last(pts ORDER BY season)")} AS scoring_class,
               current_season - max(season) AS years_since_last_active,
               current_season = max(season) AS is_active,
               current_season
        FROM (SELECT *, unnest(range(season, 2023))::INTEGER AS current_season FROM played)
        GROUP BY player_name, current_season)"""

_ACTORS_CTE = """
    film_years AS (
        SELECT actorid, release_year, round(avg(rating), 4) AS rating
        FROM actor_films WHERE release_year <= 2022 GROUP BY ALL),
    latest AS (
        SELECT actorid, current_year, last(rating ORDER BY release_year) AS rating,
               max(release_year) = current_year AS is_active
        FROM (SELECT *, unnest(range(release_year, 2023))::INTEGER AS current_year FROM film_years)
        GROUP BY actorid, current_year),
    actors AS (
        SELECT actorid, current_year, is_active,
               CASE WHEN rating > 8 THEN 'star' WHEN rating > 7 THEN 'good'
                    WHEN rating > 6 THEN 'average' ELSE 'bad' END AS quality_class
        FROM latest)"""

PLAYERS_CUMULATIVE_BACKFILL = f"WITH {_PLAYERS_CTE} SELECT * FROM players"

PLAYERS_CUMULATIVE_STEP = f"{PLAYERS_CUMULATIVE_BACKFILL} WHERE current_season = 2022"

PLAYERS_SCD_JOB = f"""
    WITH {_PLAYERS_CTE}, {_runs("players", "player_name", "current_season", "scoring_class")}
    SELECT player_name, scoring_class, run_start AS start_date, run_end AS end_date FROM runs"""

PLAYERS_SCD_INCREMENTAL = f"""
    WITH {_PLAYERS_CTE}, {_runs("players", "player_name", "current_season", "scoring_class, is_active")}
    SELECT player_name, scoring_class, is_active, run_start AS start_season,
           run_end AS end_season, 2022 AS current_season
    FROM runs"""

PLAYERS_SEASON_HISTORY = f"""
    WITH {_PLAYERS_CTE} SELECT player_name, season, pts, ast, reb, weight FROM played"""

PLAYERS_SCORING_RATIO = f"""
    WITH {_PLAYERS_CTE},
    ends AS (
        SELECT player_name, first(pts ORDER BY season)::DOUBLE AS first_pts,
               last(pts ORDER BY season)::DOUBLE AS last_pts
        FROM played GROUP BY ALL)
    SELECT player_name, last_pts / if(first_pts = 0, 1, first_pts) AS ratio_most_recent_to_first
    FROM ends"""

PLAYER_STATE_CHANGES = f"""
    WITH {_PLAYERS_CTE}
    SELECT p.player_name, p.current_season,
           CASE WHEN b.is_active IS NULL THEN 'New'
                WHEN p.is_active AND b.is_active THEN 'Continued Playing'
                WHEN p.is_active THEN 'Returned from Retirement'
                WHEN b.is_active THEN 'Retired'
                ELSE 'Stayed Retired' END AS state
    FROM players p
    LEFT JOIN players b
           ON b.player_name = p.player_name AND b.current_season = p.current_season - 1"""

PLAYER_ATTRIBUTE_SCD = f"""
    WITH observed AS (
        SELECT * FROM player_seasons
        QUALIFY row_number() OVER (
            PARTITION BY player_name, season ORDER BY height DESC, college DESC) = 1),
    {_runs("observed", "player_name", "season", "height, college")}
    SELECT player_name, height, college, run_start AS start_season, run_end AS end_season,
           run_length AS num_seasons
    FROM runs"""

ACTORS_CUMULATIVE_STEP = f"""
    WITH {_ACTORS_CTE},
    filmographies AS (
        SELECT actorid,
               first(actor ORDER BY release_year, actor DESC) FILTER (actor IS NOT NULL) AS actor,
               list(struct_pack(film, votes, rating, filmid) ORDER BY release_year, filmid) AS films
        FROM actor_films WHERE release_year <= 2022 GROUP BY actorid)
    SELECT actorid, actor, films, quality_class, is_active, current_year
    FROM filmographies JOIN actors USING (actorid) WHERE current_year = 2022"""

ACTORS_SCD_BACKFILL = f"""
    WITH {_ACTORS_CTE}, {_runs("actors", "actorid", "current_year", "quality_class, is_active")}
    SELECT actorid, quality_class, is_active, run_start AS start_date, run_end AS end_date
    FROM runs"""

ACTORS_SCD_INCREMENTAL = f"SELECT *, 2022 AS current_year FROM ({ACTORS_SCD_BACKFILL})"

# Rebuild the full history as of each correction batch and compare it with the previous one.
SCD_LATE_CORRECTION = f"""
    WITH deliveries AS (
        SELECT received_on AS as_of FROM player_season_corrections UNION SELECT DATE '0001-01-01'),
    claims AS (
        SELECT player_name, season, pts FROM player_seasons
        UNION ALL BY NAME SELECT * FROM player_season_corrections),
    played AS (
        SELECT * FROM claims JOIN deliveries ON coalesce(received_on <= as_of, true)
        WHERE player_name IS NOT NULL AND season <= 2022
        QUALIFY is_withdrawn IS NOT TRUE AND row_number() OVER (
            PARTITION BY as_of, player_name, season ORDER BY correction_id DESC, pts DESC) = 1),
    states AS (
        SELECT as_of, player_name, current_season, current_season = max(season) AS is_active,
               {scoring_class("last(pts ORDER BY season)")} AS scoring_class
        FROM (SELECT *, unnest(range(season, 2023))::INTEGER AS current_season FROM played)
        GROUP BY as_of, player_name, current_season),
    {_runs("states", "as_of, player_name", "current_season", "scoring_class, is_active")},
    histories AS (
        SELECT as_of, player_name,
               list((run_start, scoring_class, is_active) ORDER BY run_start) AS history
        FROM (SELECT DISTINCT as_of, player_name FROM deliveries, claims)
        LEFT JOIN runs USING (as_of, player_name) GROUP BY ALL),
    restated AS (
        SELECT player_name, max(as_of) AS restated_on
        FROM (SELECT * FROM histories QUALIFY history::VARCHAR <> lag(history::VARCHAR) OVER (
                  PARTITION BY player_name ORDER BY as_of))
        GROUP BY ALL)
    SELECT player_name, scoring_class, is_active, run_start AS start_season,
           run_end AS end_season, 2022 AS current_season, restated_on
    FROM runs LEFT JOIN restated USING (player_name)
    WHERE as_of = (SELECT max(as_of) FROM deliveries)"""
