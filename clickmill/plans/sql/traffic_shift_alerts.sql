WITH daily AS (
    SELECT site_id, ts::DATE AS day, count(*) AS events FROM clickstream_events GROUP BY ALL
), calendar AS (
    SELECT site_id, unnest(generate_series(min(day), DATE '2025-04-14', INTERVAL 1 DAY))::DATE AS day
    FROM daily GROUP BY site_id
), weeks AS (
    SELECT site_id, day, coalesce(events, 0) AS events, sum(events) OVER previous AS week,
           count(*) OVER previous AS days_known
    FROM calendar LEFT JOIN daily USING (site_id, day)
    WINDOW previous AS (PARTITION BY site_id ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT site_id, day, events, week / 7 AS baseline, 100 * (7 * events - week) / week AS change_pct,
       CASE WHEN 14 * events < week THEN 'drop' WHEN 14 * events > 3 * week THEN 'spike' END AS direction
FROM weeks
WHERE days_known = 7 AND week > 0 AND direction IS NOT NULL
