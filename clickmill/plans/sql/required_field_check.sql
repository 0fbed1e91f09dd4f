-- uses: topic_messages
WITH promised AS (
    SELECT 'clickstream-events' AS topic, unnest(['event_id', 'session_id', 'timestamp', 'event_type']) AS field
    UNION ALL SELECT 'user-registrations', unnest(['registration_id', 'user_id', 'email', 'timestamp'])
    UNION ALL SELECT 'conversions', unnest(['conversion_id', 'user_id', 'timestamp', 'conversion_type'])
)
SELECT topic, field, count(log_offset) AS messages, count(log_offset) - count(doc) AS unreadable,
       count(doc) FILTER (json_type(doc, '$.' || field) IS NULL) AS absent_count,
       count(doc) FILTER (json_type(doc, '$.' || field) = 'NULL') AS null_count
FROM promised LEFT JOIN topic_messages USING (topic)
GROUP BY topic, field
