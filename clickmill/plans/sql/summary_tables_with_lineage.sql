SELECT 'clickstream_events' AS source_table, 'hourly_metrics' AS target_table,
       'Count sessions and visitors per hour and site' AS transformation,
       count(*) AS source_rows, count(DISTINCT (date_trunc('hour', ts), site_id)) AS target_rows
FROM clickstream_events
UNION ALL
SELECT 'user_registrations', 'daily_registrations', 'Count sign-ups per day and site',
       count(*), count(DISTINCT (ts::DATE, site_id))
FROM user_registrations
UNION ALL
SELECT 'conversion_events', 'revenue_metrics', 'Sum purchases and revenue per day and site',
       count(*), count(DISTINCT (ts::DATE, site_id)) FILTER (conversion_type = 'presale_participate')
FROM conversion_events
