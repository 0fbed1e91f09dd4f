-- uses: well_formed_clicks
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, site_id, count(*) AS events,
       count(*) FILTER (event_type = 'page_view') AS page_views
FROM (
    SELECT * FROM well_formed_clicks
    WHERE event_id <> '' AND site_id IS NOT NULL AND ts > received_at - INTERVAL 1 HOUR
    QUALIFY log_offset = min(log_offset) OVER (
        PARTITION BY translate(event_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
)
GROUP BY ALL
