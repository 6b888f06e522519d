"""DuckDB reference queries for ``plans.feed``."""

# Parse messages whose payload is a JSON object; ``hits`` keeps those with a valid timestamp.
MESSAGES_CTE = r"""
    objects AS MATERIALIZED (
        SELECT * FROM traffic_messages
        WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END),
    fields AS (
        SELECT *, payload ->> 'ip' AS ip, payload ->> 'referrer' AS referrer,
               payload ->> 'host' AS host, payload ->> 'url' AS url,
               payload ->> 'event_time' AS time_text,
               try_strptime(time_text, '%Y-%m-%dT%H:%M:%S.%gZ') AS parsed
        FROM objects),
    decoded AS (
        SELECT *, CASE WHEN strftime(parsed, '%Y-%m-%dT%H:%M:%S.%gZ') = time_text THEN parsed END
                      AS event_timestamp
        FROM fields),
    hits AS (
        SELECT *, time_bucket(INTERVAL 5 MINUTES, event_timestamp) AS event_hour
        FROM decoded WHERE event_timestamp IS NOT NULL)"""

_GEOLOCATED_CTE = rf"""
    {MESSAGES_CTE},
    octets AS MATERIALIZED (
        SELECT DISTINCT ip, string_split(ip, '.')::BIGINT[] AS o FROM decoded
        WHERE regexp_full_match(ip, '\d{{1,9}}(\.\d{{1,9}}){{3}}')),
    places AS (
        SELECT ip, coalesce(country_code, '') AS country, coalesce(region_name, '') AS state,
               coalesce(city_name, '') AS city
        FROM (SELECT ip, ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] AS address
              FROM octets WHERE list_max(o) <= 255)
        JOIN ip_ranges ON address BETWEEN ip_from AND ip_to
        QUALIFY row_number() OVER (PARTITION BY ip ORDER BY ip_from DESC) = 1),
    located AS (SELECT * FROM decoded LEFT JOIN places USING (ip))"""

IP_GEOLOCATION = f"""
    WITH {_GEOLOCATED_CTE}
    SELECT ip, count(*) AS num_messages, country IS NOT NULL AS located, country, state, city
    FROM located GROUP BY ALL"""

STREAM_SESSIONS = f"""
    WITH {MESSAGES_CTE},
    moments AS (SELECT ip, host, event_timestamp AS ts, count(*) AS n FROM hits GROUP BY ALL),
    starts AS (
        SELECT ip, host, ts AS session_start FROM moments
        QUALIFY coalesce(
            ts > lag(ts) OVER (PARTITION BY ip, host ORDER BY ts) + INTERVAL 5 MINUTES, true))
    SELECT m.ip, m.host, session_start, max(ts) + INTERVAL 5 MINUTES AS session_end,
           sum(n)::BIGINT AS num_events
    FROM moments m ASOF JOIN starts s
      ON s.ip IS NOT DISTINCT FROM m.ip AND s.host IS NOT DISTINCT FROM m.host
     AND ts >= session_start
    GROUP BY ALL"""

SESSION_STATS_BY_HOST = f"""
    SELECT host, count(*) AS num_sessions, sum(s.num_events)::BIGINT AS num_events,
           avg(s.num_events) AS avg_events_per_session
    FROM ({STREAM_SESSIONS}) s GROUP BY host"""

LATE_ARRIVAL_MERGE = f"""
    WITH {MESSAGES_CTE},
    first_loads AS (
        SELECT payload, host, event_timestamp::DATE AS event_date,
               min(received_at)::DATE AS load_date
        FROM hits GROUP BY ALL)
    SELECT host, event_date, count(*) AS num_hits,
           count(*) FILTER (load_date > event_date) AS late_hits, max(load_date) AS last_changed_on
    FROM first_loads GROUP BY ALL"""

STREAM_PROCESSED_EVENTS = f"""
    WITH {_GEOLOCATED_CTE}
    SELECT message_id, ip, event_timestamp, referrer, host, url,
           if(country IS NULL, '{{}}', to_json(struct_pack(country, state, city))::VARCHAR)
               AS geodata,
           country, state, city
    FROM located"""

STREAM_HITS_BY_HOST = f"""
    WITH {MESSAGES_CTE} SELECT event_hour, host, count(host) AS num_hits FROM hits GROUP BY ALL"""

STREAM_HITS_BY_HOST_REFERRER = f"""
    WITH {MESSAGES_CTE}
    SELECT event_hour, host, referrer, count(host) AS num_hits FROM hits GROUP BY ALL"""

STREAM_PUBLISH_JSON = f"""
    WITH {_GEOLOCATED_CTE}
    SELECT host, country, count(*) AS num_messages, min(event_timestamp) AS first_event,
           max(event_timestamp) AS last_event
    FROM located GROUP BY ALL"""

STREAM_DATABASE_SINK = f"""
    WITH {MESSAGES_CTE} SELECT ip, event_timestamp, referrer, host, url FROM decoded"""
