SELECT ts::DATE AS event_date, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
       count(*) FILTER (NOT kept) AS rows_deleted, min(ts) FILTER (kept) AS oldest_kept
FROM (SELECT ts, ts >= TIMESTAMPTZ '2025-04-15 18:00:00+00' - INTERVAL 90 DAY AS kept FROM clickstream_events)
GROUP BY ALL
