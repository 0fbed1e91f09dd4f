WITH views AS (
    SELECT site_id, session_id, page_type, ts, lag(page_type) OVER path AS previous_page, lag(ts) OVER path AS previous_ts,
           lead(ts) OVER path IS NULL AS is_last
    FROM clickstream_events
    WHERE event_type = 'page_view'
    WINDOW path AS (PARTITION BY site_id, session_id ORDER BY ts, event_id)
), steps AS (
    SELECT site_id, session_id, previous_page AS from_page, page_type AS to_page,
           (epoch_us(ts) - epoch_us(previous_ts)) / 1e6 AS seconds
    FROM views
    UNION ALL SELECT site_id, session_id, page_type, NULL, NULL FROM views WHERE is_last
)
SELECT site_id, from_page, to_page, count(*) AS moves, count(DISTINCT session_id) AS sessions,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY site_id, from_page) AS share_pct, avg(seconds) AS avg_seconds
FROM steps
GROUP BY site_id, from_page, to_page
