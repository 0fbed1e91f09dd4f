WITH daily AS (
    SELECT ts::DATE AS day, country, count(*) AS n FROM clickstream_events WHERE country IS NOT NULL GROUP BY ALL
), sides AS (
    SELECT judged.day, country,
           coalesce(sum(n) FILTER (daily.day = judged.day), 0)::BIGINT AS events,
           coalesce(sum(n) FILTER (daily.day < judged.day), 0) AS week_events
    FROM (SELECT DISTINCT day FROM daily) judged JOIN daily ON daily.day BETWEEN judged.day - 7 AND judged.day
    GROUP BY ALL
), totals AS (
    SELECT *, sum(events) OVER (PARTITION BY day) AS total, sum(week_events) OVER (PARTITION BY day) AS week_total
    FROM sides
)
SELECT day, country, events, 100 * events / total AS share_pct,
       100 * week_events / nullif(week_total, 0) AS baseline_pct, share_pct - baseline_pct AS shift_points
FROM totals
WHERE week_total > 0 AND 20 * abs(events * week_total - week_events * total) > total * week_total
