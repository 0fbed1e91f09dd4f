WITH erased AS (
    SELECT user_id FROM user_registrations WHERE NOT consent_data
), their_sessions AS (
    SELECT session_id FROM clickstream_events WHERE nullif(user_id, '') IN (FROM erased)
), fates AS (
    SELECT 'clickstream_events' AS table_name, site_id,
           IF(user_id <> '', user_id IN (FROM erased), session_id IN (FROM their_sessions)) AS gone, false AS changed
    FROM clickstream_events
    UNION ALL SELECT 'user_registrations', site_id, user_id IN (FROM erased), false FROM user_registrations
    UNION ALL SELECT 'conversion_events', site_id, user_id IN (FROM erased), nullif(referrer_user_id, '') IN (FROM erased)
    FROM conversion_events
)
SELECT table_name, site_id, count(*) AS rows_before, count(*) FILTER (NOT gone) AS rows_after,
       count(*) FILTER (gone) AS rows_deleted, count(*) FILTER (changed AND NOT gone) AS rows_changed
FROM fates
GROUP BY ALL
