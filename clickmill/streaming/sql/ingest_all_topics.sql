-- uses: checked_messages
WITH stored_keys (topic, stored_key) AS (
    SELECT 'clickstream-events', event_id FROM clickstream_events
    UNION ALL SELECT 'user-registrations', user_id FROM user_registrations
    UNION ALL SELECT 'conversions', conversion_id FROM conversion_events
), keyed AS (
    SELECT *, CASE topic WHEN 'user-registrations' THEN user_id ELSE lower(id) END AS sent_key FROM checked_messages
), counts AS (
    SELECT t.topic, count(log_offset) AS messages, count(*) FILTER (NOT storable) AS quarantined,
           count(DISTINCT sent_key) FILTER (storable AND stored_key IS NULL) AS inserted
    FROM (SELECT unnest(['clickstream-events', 'user-registrations', 'conversions']) AS topic) t
    LEFT JOIN keyed k ON k.topic = t.topic
    LEFT JOIN stored_keys s ON s.topic = t.topic AND stored_key = sent_key
    GROUP BY t.topic
)
SELECT topic, messages, quarantined, messages - quarantined - inserted AS skipped, inserted,
       inserted + (SELECT count(*) FROM stored_keys s WHERE s.topic = counts.topic) AS stored_rows
FROM counts
