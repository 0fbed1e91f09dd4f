SELECT event_id, session_id, row_number() OVER so_far AS event_number,
       (epoch_us(ts) - epoch_us(min(ts) OVER so_far)) // 1000000 AS elapsed_seconds, event_number = 1 AS is_first
FROM clickstream_events
WINDOW so_far AS (PARTITION BY session_id ORDER BY ts, event_id)
