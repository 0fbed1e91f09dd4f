-- When the rows of the three event tables happened and were stored.
SELECT 'clickstream_events' AS table_name, ts, created_at FROM clickstream_events
UNION ALL SELECT 'user_registrations', ts, created_at FROM user_registrations
UNION ALL SELECT 'conversion_events', ts, created_at FROM conversion_events
