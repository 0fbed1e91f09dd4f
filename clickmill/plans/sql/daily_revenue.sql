-- uses: purchases
SELECT ts::DATE AS day, coalesce(sum(amount_usd), 0)::DECIMAL(25, 2) AS revenue
FROM purchases
WHERE ts >= TIMESTAMPTZ '2025-04-15 18:00:00+00' - INTERVAL 30 DAY
GROUP BY ALL
