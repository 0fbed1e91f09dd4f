-- The messages of all three topics. doc is the payload where that is a JSON object.
SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
FROM (
    SELECT 'clickstream-events' AS topic, * FROM clickstream_messages
    UNION ALL SELECT 'user-registrations', * FROM registration_messages
    UNION ALL SELECT 'conversions', * FROM conversion_messages
)
