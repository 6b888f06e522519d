"""DuckDB SQL equivalents of the plans in ``plans.traffic``."""


def _channel_expr(default_expr: str) -> str:
    return f"""CASE WHEN contains(referrer, 'crewvane') THEN 'Crewvane'
                    WHEN contains(referrer, 't.ex') THEN 'Tessik'
                    WHEN contains(referrer, 'zentrawl') THEN 'Zentrawl'
                    WHEN contains(referrer, 'crwv') THEN 'Crewvane'
                    WHEN contains(referrer, 'quillmoor') THEN 'On Site'
                    WHEN contains(referrer, 'tallowmere') THEN 'On Site'
                    ELSE {default_expr} END"""


def _funnel_sql(join_type: str) -> str:
    return f"""
    WITH hits AS (
        SELECT DISTINCT user_id, event_time, url FROM web_events
        WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
    outcomes AS (
        SELECT h.user_id, h.event_time, h.url,
               count(*) FILTER (later.url = '/api/v1/user') > 0 AS converts
        FROM hits h {join_type} hits later
          ON later.user_id = h.user_id AND later.event_time::DATE = h.event_time::DATE
         AND later.event_time > h.event_time
        GROUP BY ALL)
    SELECT url, count(*) AS num_hits, avg(converts::INTEGER) AS conversion_rate
    FROM outcomes GROUP BY url HAVING num_hits > 100 AND conversion_rate > 0"""


def _rolling_report_sql(week_frame: str, previous_week_frame: str) -> str:
    return f"""
    WITH daily AS (
        SELECT {_channel_expr("referrer")} AS channel, url, event_time::DATE AS event_date,
               count(*) AS num_hits
        FROM web_events JOIN devices USING (device_id)
        WHERE referrer IS NOT NULL AND event_time IS NOT NULL
        GROUP BY ALL)
    SELECT channel AS referrer, url, event_date, num_hits,
           sum(num_hits) OVER in_order::BIGINT AS running_total,
           sum(num_hits) OVER (in_order {week_frame})::BIGINT AS weekly_rolling_count,
           sum(num_hits) OVER (in_order {previous_week_frame})::BIGINT AS previous_weekly_rolling_count,
           num_hits / sum(num_hits) OVER (
               PARTITION BY channel, url, date_trunc('month', event_date)) AS pct_of_month,
           num_hits / sum(num_hits) OVER (PARTITION BY channel, url) AS pct_of_total
    FROM daily
    WINDOW in_order AS (PARTITION BY channel, url ORDER BY event_date)
    QUALIFY sum(num_hits) OVER (PARTITION BY channel, url) > 500"""


FUNNEL_CONVERSION = _funnel_sql("JOIN")

FUNNEL_CONVERSION_WITH_EXITS = _funnel_sql("LEFT JOIN")

CHANNEL_SIGNUP_FUNNEL = f"""
    WITH hits AS (SELECT * FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
    visits AS (SELECT * FROM hits WHERE url = '/signup'),
    completed AS (
        SELECT v.user_id FROM visits v JOIN hits done
            ON done.user_id = v.user_id AND done.url = '/api/v1/user'
           AND done.event_time::DATE = v.event_time::DATE AND done.event_time > v.event_time),
    users AS (
        SELECT {_channel_expr("if(referrer IS NULL, 'Direct', 'Other')")} AS channel,
               user_id IN (SELECT user_id FROM visits) AS visited,
               user_id IN (SELECT user_id FROM completed) AS signed_up
        FROM hits
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time, referrer) = 1)
    SELECT channel, count(*) AS num_users, count(*) FILTER (visited) AS visited_signup,
           count(*) FILTER (signed_up) AS completed_signup,
           avg(signed_up::INTEGER) AS conversion_rate
    FROM users GROUP BY channel"""

DEVICE_HITS_DASHBOARD = """
    WITH hits AS (
        SELECT coalesce(os_type, 'unknown') AS os_type,
               coalesce(device_type, 'unknown') AS device_type,
               coalesce(browser_type, 'unknown') AS browser_type
        FROM web_events JOIN devices USING (device_id))
    SELECT 'os_type__device_type__browser' AS aggregation_level, os_type, device_type,
           browser_type, count(*) AS number_of_hits
    FROM hits GROUP BY ALL
    UNION ALL SELECT 'os_type', os_type, '(overall)', '(overall)', count(*)
    FROM hits GROUP BY os_type
    UNION ALL SELECT 'device_type', '(overall)', device_type, '(overall)', count(*)
    FROM hits GROUP BY device_type
    UNION ALL SELECT 'browser_type', '(overall)', '(overall)', browser_type, count(*)
    FROM hits GROUP BY browser_type"""

REFERRER_CHANNELS = f"""
    SELECT {_channel_expr("referrer")} AS channel, count(*) AS num_hits,
           count(DISTINCT referrer) AS num_referrers
    FROM web_events GROUP BY ALL"""

ROLLING_TRAFFIC_REPORT = _rolling_report_sql(
    "ROWS 6 PRECEDING", "ROWS BETWEEN 13 PRECEDING AND 6 PRECEDING"
)

ROLLING_TRAFFIC_REPORT_CALENDAR = _rolling_report_sql(
    "RANGE INTERVAL 6 DAYS PRECEDING",
    "RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING",
)

HOST_TREND_SMOOTHING = """
    WITH daily AS (
        SELECT host, event_time::DATE AS day, count(*) AS hits FROM web_events
        WHERE host IS NOT NULL AND event_time::DATE <= DATE '2023-03-31' GROUP BY ALL),
    aged AS (SELECT *, unnest(range(DATE '2023-04-01' - day))::INTEGER AS age FROM daily),
    sums AS (
        SELECT host, day + age AS event_date,
               sum(if(age = 0, hits, 0))::BIGINT AS num_hits,
               sum(if(age <= 6, hits, 0))::BIGINT AS week_hits,
               sum(if(age BETWEEN 7 AND 13, hits, 0))::BIGINT AS previous_week_hits
        FROM aged GROUP BY ALL)
    SELECT *, week_hits / 7 AS moving_average,
           week_hits / nullif(previous_week_hits, 0) AS week_over_week
    FROM sums"""

REFERRER_DOMAIN_CUSTOM_RULE = r"""
    SELECT host,
           CASE WHEN contains(referrer, '://') THEN regexp_replace(
               translate(regexp_extract(referrer, '://([^/?#:]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '^www\.', '') END AS referrer_domain,
           count(*) AS num_hits
    FROM web_events GROUP BY ALL"""

SEARCH_TERMS_CUSTOM_RECORDS = r"""
    SELECT string_split(url, '?')[1] AS page,
           regexp_extract_all(regexp_extract(url, '(?s)\?(.*)', 1), '(?:^|&)q=([^&]*)', 1)[1]
               AS search_term,
           count(*) AS num_hits
    FROM web_events GROUP BY ALL"""
