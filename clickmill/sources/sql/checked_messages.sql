-- Every message, with whether it is well-formed and storable, and its most used fields.
-- uses: topic_messages constraint_violations
SELECT m.*, coalesce(well_formed, true) AS well_formed, v.topic IS NULL AS storable,
       CASE WHEN bad_time IS NOT TRUE THEN try_cast(doc ->> 'timestamp' AS TIMESTAMPTZ) END AS ts,
       try_cast(doc ->> 'site_id' AS BIGINT) AS site_id,
       doc ->> 'user_id' AS user_id,
       doc ->> CASE m.topic WHEN 'conversions' THEN 'conversion_id'
                            WHEN 'user-registrations' THEN 'registration_id' ELSE 'event_id' END AS id
FROM topic_messages m LEFT JOIN (
    SELECT topic, log_offset, bool_and(reason NOT IN ('unreadable', 'type')) AS well_formed,
           bool_or(field = 'timestamp') AS bad_time
    FROM constraint_violations GROUP BY ALL
) v ON m.topic = v.topic AND m.log_offset = v.log_offset
