SELECT ts::DATE AS event_date, strftime(ts, '%Y_%m') AS event_month, count(*) AS row_count,
       count(DISTINCT session_id) AS sessions, min(ts) AS first_ts, max(ts) AS last_ts
FROM clickstream_events
GROUP BY ALL
