-- uses: well_formed_clicks
WITH history AS (
    SELECT site_id, date_trunc('minute', ts) AS minute_start, count(*) AS events
    FROM clickstream_events
    WHERE ts >= TIMESTAMPTZ '2025-04-14 18:00:00+00' AND ts < TIMESTAMPTZ '2025-04-15 18:00:00+00'
    GROUP BY ALL
), baselines AS (
    SELECT site_id, list_avg(list_resize(list(events), 1440, 0)) AS baseline_mean,
           list_stddev_samp(list_resize(list(events), 1440, 0)) AS baseline_std
    FROM history GROUP BY site_id
)
SELECT site_id, date_trunc('minute', received_at) AS minute_start, count(*) AS events, baseline_mean, baseline_std
FROM well_formed_clicks JOIN baselines USING (site_id)
GROUP BY ALL
HAVING events > baseline_mean + 3 * baseline_std
