SELECT date_trunc('minute', created_at) AS minute_start, count(*) AS events_processed
FROM clickstream_events
WHERE created_at >= TIMESTAMPTZ '2025-04-15 18:00:00+00' - INTERVAL 10 MINUTE
GROUP BY ALL
