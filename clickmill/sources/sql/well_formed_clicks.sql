-- The well-formed click messages. Live analytics count the accepted ones.
-- uses: checked_messages
SELECT log_offset, received_at, ts, site_id, user_id, id AS event_id, doc ->> 'session_id' AS session_id,
       doc ->> 'event_type' AS event_type, doc ->> 'user_agent' AS user_agent,
       doc ->> 'country' AS country, doc ->> 'device_type' AS device_type,
       try_cast(doc ->> 'session_duration' AS INT) AS session_duration,
       try_cast(doc ->> 'page_load_time' AS DOUBLE) AS page_load_time,
       event_id <> '' AND session_id <> '' AS accepted
FROM checked_messages
WHERE topic = 'clickstream-events' AND well_formed
