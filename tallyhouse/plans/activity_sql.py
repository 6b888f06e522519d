"""DuckDB reference queries for ``plans.activity``."""

_ACTIVE_DAYS_CTE = """
    active AS (
        SELECT DISTINCT user_id, event_time::DATE AS day FROM web_events
        WHERE user_id IS NOT NULL AND event_time::DATE <= DATE '2023-03-31')"""

_BROWSER_DAYS_CTE = """
    browser_days AS (
        SELECT DISTINCT user_id, coalesce(browser_type, 'unknown') AS browser_type,
               event_time::DATE AS day, DATE '2023-03-31' AS date
        FROM web_events JOIN devices USING (device_id)
        WHERE user_id IS NOT NULL AND event_time::DATE <= DATE '2023-03-31')"""

_BITMASK_EXPR = (
    "coalesce(sum(2 ** (31 - (date - day))) FILTER (date - day <= 31), 0)::BIGINT"
)

# One row per user and date since their first activity, with cumulative active dates.
_GROWTH_STATES_CTE = f"""
    {_ACTIVE_DAYS_CTE},
    seen AS (
        SELECT *, day + unnest(range(DATE '2023-04-01' - day))::INTEGER AS date FROM active),
    histories AS (
        SELECT user_id, date, min(day) AS first_active_date, max(day) AS last_active_date,
               max(day) = date AS is_active, date - max(day) FILTER (day < date) AS gap,
               list(day ORDER BY day) AS dates_active, {_BITMASK_EXPR} AS datelist_int
        FROM seen GROUP BY user_id, date),
    states AS (
        SELECT *,
               CASE WHEN date = first_active_date THEN 'New'
                    WHEN is_active THEN if(gap = 1, 'Retained', 'Resurrected')
                    ELSE if(gap = 1, 'Churned', 'Stale') END AS daily_active_state,
               CASE WHEN date = first_active_date THEN 'New'
                    WHEN gap <= 7 THEN 'Retained'
                    WHEN is_active THEN 'Resurrected'
                    ELSE if(gap = 8, 'Churned', 'Stale') END AS weekly_active_state
        FROM histories)"""


def _activity_metrics_sql(newest_age: int) -> str:
    return f"""
    WITH {_ACTIVE_DAYS_CTE},
    aged AS (SELECT user_id, DATE '2023-03-31' - day AS age, age - {newest_age} AS bit FROM active),
    counts AS (
        SELECT user_id,
               coalesce(sum(2 ** (31 - bit)) FILTER (bit >= 0 AND age <= 31), 0)::BIGINT AS mask,
               count(*) FILTER (bit >= 0 AND age <= 31)::INTEGER AS l32,
               count(*) FILTER (bit BETWEEN 0 AND 6)::INTEGER AS l7,
               count(*) FILTER (bit BETWEEN 7 AND 13) AS week_before
        FROM aged GROUP BY user_id)
    SELECT user_id, mask AS datelist_int, l32 > 0 AS monthly_active, l32, l7 > 0 AS weekly_active,
           l7, week_before > 0 AS weekly_active_previous_week
    FROM counts"""


USERS_CUMULATED_STEP = f"""
    WITH {_ACTIVE_DAYS_CTE}
    SELECT user_id, list(day ORDER BY day) AS dates_active, DATE '2023-03-31' AS date
    FROM active GROUP BY user_id"""

USER_DEVICES_CUMULATED_STEP = f"""
    WITH {_BROWSER_DAYS_CTE}
    SELECT user_id, browser_type, list(day ORDER BY day) AS device_activity_datelist, date
    FROM browser_days GROUP BY ALL"""

HOSTS_CUMULATED_STEP = """
    SELECT host, list_sort(list(DISTINCT event_time::DATE)) AS host_activity_datelist,
           DATE '2023-03-31' AS date
    FROM web_events WHERE host IS NOT NULL AND event_time::DATE <= DATE '2023-03-31'
    GROUP BY host"""

USER_DATELIST_INT = f"""
    WITH {_ACTIVE_DAYS_CTE}
    SELECT user_id, {_BITMASK_EXPR} AS datelist_int, date
    FROM (SELECT *, DATE '2023-03-31' AS date FROM active) GROUP BY user_id, date"""

USER_DEVICES_DATELIST_INT = f"""
    WITH {_BROWSER_DAYS_CTE}
    SELECT user_id, browser_type, {_BITMASK_EXPR} AS datelist_int, date
    FROM browser_days GROUP BY user_id, browser_type, date"""

USER_BROWSER_ACTIVITY_MAPS = f"""
    WITH {_BROWSER_DAYS_CTE},
    browsers AS (
        SELECT user_id, browser_type, date, list(day ORDER BY day) AS days, {_BITMASK_EXPR} AS mask
        FROM browser_days GROUP BY user_id, browser_type, date)
    SELECT user_id,
           map_from_entries(list((browser_type, days) ORDER BY browser_type))
               AS device_activity_datelist,
           map_from_entries(list((browser_type, mask) ORDER BY browser_type)) AS datelist_int,
           date
    FROM browsers GROUP BY user_id, date"""

USER_ACTIVITY_METRICS = _activity_metrics_sql(newest_age=0)

USER_ACTIVITY_METRICS_BEFORE_TODAY = _activity_metrics_sql(newest_age=1)

GROWTH_ACCOUNTING_STEP = f"""
    WITH {_GROWTH_STATES_CTE}
    SELECT user_id::VARCHAR AS user_id, first_active_date, last_active_date, daily_active_state,
           weekly_active_state, dates_active, date
    FROM states WHERE date = DATE '2023-03-31'"""

GROWTH_ACCOUNTING_BACKFILL = f"""
    WITH {_GROWTH_STATES_CTE}
    SELECT user_id::VARCHAR AS user_id, first_active_date, last_active_date, daily_active_state,
           weekly_active_state, date
    FROM states"""

DAILY_LOAD_CATCH_UP = f"""
    WITH {_GROWTH_STATES_CTE}
    SELECT user_id, date, len(dates_active)::INTEGER AS days_active, datelist_int,
           daily_active_state
    FROM states WHERE date >= DATE '2023-03-28'"""

RETENTION_CURVE = f"""
    WITH {_GROWTH_STATES_CTE}
    SELECT (date - first_active_date)::INTEGER AS days_since_first_active,
           avg(is_active::INTEGER) AS pct_active, count(*) AS num_users
    FROM states GROUP BY ALL"""

RETENTION_BY_FIRST_WEEKDAY = f"""
    WITH {_GROWTH_STATES_CTE}
    SELECT strftime(first_active_date, '%a') AS first_weekday,
           (date - first_active_date)::INTEGER AS days_since_first_active,
           avg(is_active::INTEGER) AS pct_active, count(*) AS num_users
    FROM states GROUP BY ALL"""

COHORT_RETENTION_MATRIX = f"""
    WITH {_GROWTH_STATES_CTE},
    weeks AS (
        SELECT user_id, date_trunc('week', first_active_date)::DATE AS cohort_week,
               date_trunc('week', date)::DATE AS week, bool_or(is_active) AS is_active
        FROM states GROUP BY ALL)
    SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since_first,
           count(*) AS cohort_size, count(*) FILTER (is_active) AS active_users,
           avg(is_active::INTEGER) AS pct_active
    FROM weeks GROUP BY ALL"""

DAILY_GROWTH_REPORT = f"""
    WITH {_GROWTH_STATES_CTE},
    days AS (
        SELECT date,
               count(*) FILTER (daily_active_state = 'New') AS new_users,
               count(*) FILTER (daily_active_state = 'Retained') AS retained_users,
               count(*) FILTER (daily_active_state = 'Resurrected') AS resurrected_users,
               count(*) FILTER (daily_active_state = 'Churned') AS churned_users,
               count(*) FILTER (is_active) AS daily_active,
               count(*) FILTER (date - last_active_date < 7) AS weekly_active,
               count(*) FILTER (date - last_active_date < 32) AS monthly_active
        FROM states GROUP BY date)
    SELECT *, daily_active - lag(daily_active, 1, 0) OVER (ORDER BY date) AS net_growth FROM days"""
