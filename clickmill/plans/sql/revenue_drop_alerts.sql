-- uses: purchases
WITH timeline AS (
    SELECT ts, amount_usd, false AS judged FROM purchases
    UNION ALL
    SELECT unnest(generate_series(
        date_trunc('minute', min(ts)), TIMESTAMPTZ '2025-04-15 18:00:00+00', INTERVAL 1 MINUTE)), 0, true
    FROM purchases
), sums AS (
    SELECT ts, judged,
           sum(amount_usd) OVER (ORDER BY epoch_us(ts) RANGE 86399999999 PRECEDING) AS revenue,
           sum(amount_usd) OVER (ORDER BY epoch_us(ts) RANGE 172799999999 PRECEDING) - revenue AS baseline
    FROM timeline
), low AS (
    SELECT *, ts - to_minutes(row_number() OVER (ORDER BY ts)) AS run
    FROM sums
    WHERE judged AND baseline > 0 AND revenue < 0.8 * baseline
)
SELECT min(ts) AS low_from, low_from + INTERVAL 15 MINUTE AS fired_at, max(ts) AS low_until,
       list(revenue ORDER BY ts)[16]::DECIMAL(25, 2) AS revenue_24h,
       list(baseline ORDER BY ts)[16]::DECIMAL(25, 2) AS baseline_24h
FROM low
GROUP BY run
HAVING count(*) >= 16
