SELECT site_id, country, device_type, count(DISTINCT session_id) AS active_sessions,
       TIMESTAMPTZ '2025-04-15 18:00:00+00' AS last_updated
FROM clickstream_events
WHERE ts >= TIMESTAMPTZ '2025-04-15 18:00:00+00' - INTERVAL 30 MINUTE
GROUP BY site_id, country, device_type
