SELECT event_id, site_id, ts,
       count(*) OVER (PARTITION BY site_id ORDER BY epoch_us(ts) RANGE BETWEEN 299999999 PRECEDING AND 1 PRECEDING)
           + row_number() OVER (PARTITION BY site_id, ts ORDER BY event_id) AS event_count
FROM clickstream_events
