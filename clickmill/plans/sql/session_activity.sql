SELECT session_id, site_id, count(*) AS event_count, max(ts) AS last_activity
FROM clickstream_events
WHERE ts >= TIMESTAMPTZ '2025-04-15 18:00:00+00' - INTERVAL 30 MINUTE
GROUP BY ALL
