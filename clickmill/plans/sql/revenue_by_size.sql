-- uses: purchases
SELECT date_trunc('hour', ts) AS hour_start,
       CASE WHEN amount_usd < 100 THEN 'micro' WHEN amount_usd < 1000 THEN 'small'
            WHEN amount_usd < 10000 THEN 'medium' ELSE 'large' END AS size_class,
       sum(amount_usd)::DECIMAL(25, 2) AS revenue
FROM purchases
WHERE ts >= TIMESTAMPTZ '2025-04-15 18:00:00+00' - INTERVAL 7 DAY
GROUP BY ALL
