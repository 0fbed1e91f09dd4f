SELECT page_type, site_id, site_name, count(*) AS page_views, count(DISTINCT session_id) AS unique_sessions,
       avg(page_load_time) AS avg_load_time, TIMESTAMPTZ '2025-04-15 18:00:00+00' AS last_updated,
       row_number() OVER (ORDER BY count(*) DESC, site_id, page_type, site_name)::INT AS rank
FROM clickstream_events
WHERE event_type = 'page_view' AND ts >= TIMESTAMPTZ '2025-04-15 00:00:00+00'
GROUP BY page_type, site_id, site_name
