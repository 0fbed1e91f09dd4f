WITH aged AS (
    SELECT *, TIMESTAMPTZ '2025-04-15 18:00:00+00' - ts AS age FROM clickstream_events
), viewing AS (
    SELECT count(*) AS views FROM aged WHERE age <= INTERVAL 1 HOUR AND event_type = 'page_view' GROUP BY session_id
)
SELECT count(DISTINCT (site_id, country, device_type)) AS active_segments,
       count(DISTINCT session_id) AS active_sessions,
       (SELECT count(*) * 1e6 / nullif(epoch_us(max(ts)) - epoch_us(min(ts)), 0)
        FROM aged WHERE age <= INTERVAL 5 MINUTE) AS events_per_second,
       1000 * avg(page_load_time) FILTER (age <= INTERVAL 5 MINUTE) AS avg_load_time_ms,
       (SELECT (20000 * count(*) FILTER (views = 1) + count(*)) // nullif(2 * count(*), 0) / 100
        FROM viewing) AS bounce_rate
FROM aged
WHERE age <= INTERVAL 30 MINUTE
