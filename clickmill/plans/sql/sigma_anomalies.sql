WITH counts AS (
    SELECT site_id, date_trunc('minute', ts) AS minute_start, count(*) AS events FROM clickstream_events GROUP BY ALL
), histories AS (
    SELECT *, sum(events) OVER history AS total, sum(events * events) OVER history AS squares
    FROM counts
    WINDOW history AS (
        PARTITION BY site_id ORDER BY minute_start
        RANGE BETWEEN INTERVAL 1440 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    )
)
SELECT site_id, minute_start, events, total / 1440 AS baseline_mean,
       sqrt((squares - total * total / 1440) / 1439) AS baseline_std
FROM histories
WHERE events > baseline_mean + 3 * baseline_std
