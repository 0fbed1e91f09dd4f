-- uses: well_formed_clicks
WITH clicks AS (
    SELECT 'backfill' AS source, * FROM clickstream_events
    UNION ALL BY NAME
    SELECT 'stream' AS source, * FROM well_formed_clicks
    WHERE site_id IS NOT NULL AND ts > received_at - INTERVAL 1 HOUR
), measured AS (
    SELECT source, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, site_id,
           nullif(country, '') AS country, nullif(device_type, '') AS device_type, count(*) AS total_events,
           count(DISTINCT session_id) AS unique_sessions, count(DISTINCT user_id) AS unique_users,
           count(*) FILTER (event_type = 'page_view') AS page_views, avg(page_load_time) AS avg_page_load_time
    FROM clicks GROUP BY 1, 2, 3, 4, 5
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, * EXCLUDE (source, window_start),
       min(source) OVER same_key AS origin
FROM measured
WINDOW same_key AS (PARTITION BY window_start, site_id, country, device_type)
QUALIFY source = max(source) OVER same_key
