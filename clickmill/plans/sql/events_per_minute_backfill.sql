SELECT date_trunc('minute', c.ts) + INTERVAL 1 MINUTE AS ts, site_id, 'events_per_minute' AS metric_name,
       count(*)::DOUBLE AS metric_value
FROM clickstream_events c
GROUP BY 1, 2
