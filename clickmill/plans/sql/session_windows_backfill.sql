WITH pauses AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY session_id ORDER BY ts) AS pause FROM clickstream_events
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY session_id ORDER BY ts) AS stretch
    FROM pauses
)
SELECT session_id, min(ts) AS first_at, max(ts) AS last_at, count(*) AS events,
       count(*) FILTER (event_type = 'page_view') AS page_views,
       (epoch_us(last_at) - epoch_us(first_at)) / 1e6 AS duration_seconds
FROM numbered
GROUP BY session_id, stretch
