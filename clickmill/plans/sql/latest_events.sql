SELECT row_number() OVER (ORDER BY ts DESC, event_id)::INT AS rank, event_id, ts, event_type, site_name, country
FROM clickstream_events
QUALIFY rank <= 10
