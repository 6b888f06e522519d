"""DuckDB reference queries for ``plans.experiments``."""

_BUCKET_EXPR = (
    "(('0x' || md5('button_color_v3:' || user_id)[:8])::BIGINT % 10000)::INTEGER"
)
_CELL_EXPR = f"if({_BUCKET_EXPR} < 5000, 'control', 'test')"

_OUTCOMES_CTE = f"""
    exposed AS (
        SELECT user_id, min(event_time) AS exposure FROM web_events
        WHERE url = '/tasks' AND user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY user_id),
    outcomes AS (
        SELECT user_id, {_CELL_EXPR} AS cell,
               count(*) FILTER (url = '/signup' AND event_time > exposure
                                AND event_time <= exposure + INTERVAL 24 HOURS) > 0 AS signed_up,
               count(*) FILTER (event_time::DATE - exposure::DATE BETWEEN 7 AND 13) > 0 AS retained
        FROM exposed JOIN web_events USING (user_id) GROUP BY user_id)"""


def _proportion_test_sql(success_col: str) -> str:
    return f"""
    WITH {_OUTCOMES_CTE},
    cells AS (
        SELECT count(*) FILTER (cell = 'control') AS control_users,
               count(*) FILTER (cell = 'test') AS test_users,
               avg({success_col}::INTEGER) FILTER (cell = 'control') AS control_rate,
               avg({success_col}::INTEGER) FILTER (cell = 'test') AS test_rate,
               avg({success_col}::INTEGER) AS p
        FROM outcomes)
    SELECT 'button_color_v3' AS experiment, control_users, test_users, control_rate, test_rate,
           test_rate / nullif(control_rate, 0) - 1 AS lift,
           (test_rate - control_rate) / nullif(sqrt(
               p * (1 - p) * (1 / nullif(control_users, 0) + 1 / nullif(test_users, 0))), 0)
               AS z_score,
           abs(z_score) > 1.96 AS is_significant
    FROM cells"""


EXPERIMENT_ASSIGNMENT = f"""
    SELECT DISTINCT user_id, 'button_color_v3' AS experiment, {_BUCKET_EXPR} AS bucket, {_CELL_EXPR} AS cell
    FROM web_events WHERE user_id IS NOT NULL"""

EXPERIMENT_TREATMENTS = f"""
    SELECT DISTINCT user_id,
           ['Blue', 'Green', 'Red', 'Orange', 'blue'][{_BUCKET_EXPR} // 2000 + 1] AS button_color,
           if(button_color IN ('Green', 'Orange'), 'Start today', 'Welcome') AS paragraph_text,
           if(button_color IN ('Red', 'Orange'), 2, 1) AS task_id
    FROM web_events WHERE url = '/tasks' AND user_id IS NOT NULL"""

EXPERIMENT_ALLOCATION_CHECK = f"""
    WITH exposed AS (
        SELECT DISTINCT user_id, {_CELL_EXPR} AS cell FROM web_events
        WHERE url = '/tasks' AND user_id IS NOT NULL),
    sizes AS (
        SELECT cell, count(user_id) AS num_users, sum(count(user_id)) OVER () / 2 AS expected_users
        FROM (VALUES ('control'), ('test')) cells(cell) LEFT JOIN exposed USING (cell)
        GROUP BY cell)
    SELECT *, (num_users - expected_users) / nullif(sqrt(expected_users / 2), 0) AS z_score,
           abs(z_score) > 3.29 AS is_misallocated
    FROM sizes"""

EXPERIMENT_METRICS = f"""
    WITH {_OUTCOMES_CTE}
    SELECT cell, count(*) AS num_users,
           count(*) FILTER (signed_up) AS signups, avg(signed_up::INTEGER) AS signup_rate,
           count(*) FILTER (retained) AS retained_users, avg(retained::INTEGER) AS retention_rate
    FROM outcomes GROUP BY cell"""

EXPERIMENT_SIGNUP_SIGNIFICANCE = _proportion_test_sql("signed_up")

EXPERIMENT_RETENTION_SIGNIFICANCE = _proportion_test_sql("retained")

EXPERIMENT_REVENUE_SIGNIFICANCE = f"""
    WITH known AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
    exposed AS (
        SELECT user_id, min(ts) AS exposure FROM known WHERE event_type = 'view' GROUP BY user_id),
    outcomes AS (
        SELECT {_CELL_EXPR} AS cell,
               coalesce(sum(value) FILTER (
                   event_type = 'purchase' AND isfinite(value)
                   AND ts > exposure AND ts <= exposure + INTERVAL 168 HOURS), 0) AS revenue
        FROM exposed JOIN known USING (user_id) GROUP BY user_id),
    cells AS (
        SELECT count(*) FILTER (cell = 'control') AS control_users,
               count(*) FILTER (cell = 'test') AS test_users,
               avg(revenue) FILTER (cell = 'control') AS control_mean,
               avg(revenue) FILTER (cell = 'test') AS test_mean,
               var_samp(revenue) FILTER (cell = 'control') / control_users AS c,
               var_samp(revenue) FILTER (cell = 'test') / test_users AS t
        FROM outcomes)
    SELECT 'button_color_v3' AS experiment, control_users, test_users, control_mean, test_mean,
           test_mean / nullif(control_mean, 0) - 1 AS lift,
           (test_mean - control_mean) / nullif(sqrt(c + t), 0) AS t_score,
           (c + t) ** 2 / nullif(c ** 2 / (control_users - 1) + t ** 2 / (test_users - 1), 0)
               AS degrees_of_freedom
    FROM cells"""
