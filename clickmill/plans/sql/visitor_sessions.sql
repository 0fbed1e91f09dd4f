WITH pauses AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY ip_address, device_type ORDER BY ts) AS pause
    FROM clickstream_events
    WHERE ip_address IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY ip_address, device_type ORDER BY ts) AS visit
    FROM pauses
)
SELECT ip_address, device_type, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events,
       count(*) FILTER (event_type = 'page_view') AS page_views, count(DISTINCT session_id) AS client_sessions,
       (epoch_us(last_ts) - epoch_us(first_ts)) / 1e6 AS duration_seconds
FROM numbered
GROUP BY ip_address, device_type, visit
