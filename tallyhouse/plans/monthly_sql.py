"""DuckDB SQL equivalents of the plans in ``plans.monthly``."""

# Daily hit counts per user, joined to a date spine covering each month the user was active.
USER_DAYS_CTE = """
    daily AS (
        SELECT user_id, date_trunc('month', event_time)::DATE AS month_start,
               event_time::DATE AS day, count(*) AS hits
        FROM web_events WHERE user_id IS NOT NULL AND event_time::DATE <= DATE '2023-03-31'
        GROUP BY ALL),
    months AS (SELECT user_id, month_start, min(day) AS first_found_date FROM daily GROUP BY ALL),
    grid AS (
        SELECT *, month_start + unnest(range(day(last_day(month_start))))::INTEGER AS day
        FROM months),
    user_days AS (SELECT * FROM grid LEFT JOIN daily USING (user_id, month_start, day))"""

MONTHLY_USER_SITE_HITS_STEP = f"""
    WITH {USER_DAYS_CTE}
    SELECT user_id, list(hits ORDER BY day) AS hit_array, month_start, first_found_date,
           DATE '2023-03-31' AS date_partition
    FROM user_days WHERE month_start = DATE '2023-03-01' GROUP BY ALL"""

MONTHLY_HITS_POSITION_SUMS = f"""
    WITH {USER_DAYS_CTE}
    SELECT g.day AS date_partition, g.month_start,
           sum(hits) FILTER (day(d.day) = 1)::BIGINT AS num_hits_day_1,
           sum(hits) FILTER (day(d.day) = 2)::BIGINT AS num_hits_day_2
    FROM grid g
    JOIN daily d ON d.user_id = g.user_id AND d.month_start = g.month_start AND d.day <= g.day
    GROUP BY ALL"""

ARRAY_METRICS_UPSERT = f"""
    WITH {USER_DAYS_CTE}
    SELECT user_id, month_start, 'site_hits' AS metric_name,
           list(coalesce(hits, 0)::DOUBLE ORDER BY day) AS metric_array
    FROM user_days GROUP BY ALL"""

ARRAY_METRICS_DAILY_TOTALS = f"""
    WITH {USER_DAYS_CTE}
    SELECT 'site_hits' AS metric_name, day AS adjusted_date,
           sum(coalesce(hits, 0))::DOUBLE AS value
    FROM user_days GROUP BY ALL"""

HOST_ACTIVITY_REDUCED_STEP = """
    WITH daily AS (
        SELECT date_trunc('month', event_time)::DATE AS month, host, event_time::DATE AS day,
               count(*) AS hits, count(DISTINCT user_id) AS visitors
        FROM web_events WHERE host IS NOT NULL AND event_time::DATE <= DATE '2023-03-31'
        GROUP BY ALL),
    grid AS (
        SELECT *, month + unnest(range(day(last_day(month))))::INTEGER AS day
        FROM (SELECT DISTINCT month, host FROM daily))
    SELECT month, host, list(coalesce(hits, 0) ORDER BY day) AS hit_array,
           list(coalesce(visitors, 0) ORDER BY day) AS unique_visitors
    FROM grid LEFT JOIN daily USING (month, host, day) GROUP BY ALL"""
