-- uses: stored_events
SELECT table_name, count(created_at) AS row_count,
       count(*) FILTER (created_at >= TIMESTAMPTZ '2025-04-15 18:00:00+00' - INTERVAL 5 MINUTE) AS recent_rows,
       max(created_at) AS latest_record
FROM (SELECT unnest(['clickstream_events', 'user_registrations', 'conversion_events']) AS table_name)
LEFT JOIN stored_events USING (table_name)
GROUP BY table_name
