-- uses: checked_messages
SELECT * FROM clickstream_events
UNION ALL
SELECT lower(id), lower(doc ->> 'session_id'), user_id, ts, doc ->> 'event_type', doc ->> 'page_type',
       doc ->> 'page_url', doc ->> 'referrer', doc ->> 'user_agent', doc ->> 'ip_address', doc ->> 'country',
       doc ->> 'city', doc ->> 'device_type', doc ->> 'browser', (doc ->> 'session_duration')::INT,
       (doc ->> 'page_load_time')::DOUBLE, site_id, doc ->> 'site_name', doc ->> 'button_clicked',
       doc ->> 'form_filled', (doc ->> 'scroll_depth')::DOUBLE, coalesce(doc -> 'bounce', 'false')::BOOLEAN, received_at
FROM checked_messages
WHERE topic = 'clickstream-events' AND storable AND lower(id) NOT IN (SELECT event_id FROM clickstream_events)
QUALIFY log_offset = min(log_offset) OVER (PARTITION BY lower(id))
