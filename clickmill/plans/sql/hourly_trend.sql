SELECT date_trunc('hour', ts) AS hour_start, count(DISTINCT (site_id, session_id)) AS total_sessions,
       count(DISTINCT (site_id, session_id)) FILTER (event_type = 'page_view') AS total_visitors
FROM clickstream_events
GROUP BY hour_start
ORDER BY hour_start DESC
LIMIT 5
