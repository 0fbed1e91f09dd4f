-- uses: well_formed_clicks
SELECT date_trunc('minute', received_at) + INTERVAL 1 MINUTE AS ts, site_id, 'events_per_minute' AS metric_name,
       count(*)::DOUBLE AS metric_value
FROM well_formed_clicks
WHERE site_id IS NOT NULL
GROUP BY 1, 2
