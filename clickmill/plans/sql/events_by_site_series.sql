SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, site_id, count(*) AS total_events
FROM clickstream_events
WHERE window_start >= TIMESTAMPTZ '2025-04-15 18:00:00+00' - INTERVAL 2 HOUR
GROUP BY ALL
