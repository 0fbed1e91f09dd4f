SELECT row_number() OVER (ORDER BY count(*) DESC, device_type)::INT AS rank, device_type, count(*) AS events,
       100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM clickstream_events
WHERE device_type IS NOT NULL AND ts >= TIMESTAMPTZ '2025-04-15 18:00:00+00' - INTERVAL 24 HOUR
GROUP BY device_type
