-- uses: purchases
WITH daily AS (
    SELECT r.site_id, r.ts::DATE AS day, count(DISTINCT r.user_id) AS registrations, count(DISTINCT p.user_id) AS buyers
    FROM user_registrations r
    LEFT JOIN purchases p ON p.user_id = r.user_id AND p.ts BETWEEN r.ts AND r.ts + INTERVAL 24 HOUR
    GROUP BY ALL
), weeks AS (
    SELECT *, sum(registrations) OVER previous AS week_users, sum(buyers) OVER previous AS week_buyers
    FROM daily
    WINDOW previous AS (
        PARTITION BY site_id ORDER BY day RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT site_id, day, registrations, buyers, 100 * buyers / registrations AS rate,
       100 * week_buyers / week_users AS baseline_rate,
       CASE WHEN 2 * buyers * week_users < week_buyers * registrations THEN 'drop'
            WHEN 2 * buyers * week_users > 3 * week_buyers * registrations THEN 'rise' END AS direction
FROM weeks
WHERE day <= DATE '2025-04-13' AND week_buyers > 0 AND direction IS NOT NULL
