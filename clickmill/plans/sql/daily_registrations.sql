SELECT ts::DATE AS day, count(*) AS registrations
FROM user_registrations
WHERE ts >= TIMESTAMPTZ '2025-04-15 18:00:00+00' - INTERVAL 30 DAY
GROUP BY ALL
