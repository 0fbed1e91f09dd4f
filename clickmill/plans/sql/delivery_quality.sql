-- uses: checked_messages
SELECT topic, date_trunc('hour', received_at) AS hour_start, count(*) AS messages,
       count(*) FILTER (NOT storable) AS invalid,
       count(*) FILTER (storable AND arrival > 1) AS duplicates,
       count(*) FILTER (storable AND ts <= received_at - INTERVAL 1 HOUR) AS late,
       count(*) FILTER (storable AND ts > received_at) AS early
FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, storable, lower(id) ORDER BY log_offset) AS arrival
    FROM checked_messages
)
GROUP BY ALL
