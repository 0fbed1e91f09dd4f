-- uses: site_outcomes
SELECT row_number() OVER (ORDER BY count(DISTINCT session_id) DESC, site_id)::INT AS rank, site_id,
       count(DISTINCT session_id) AS visitors,
       count(DISTINCT session_id) FILTER (page_type = 'register') AS register_views,
       coalesce(users, 0) AS registrations, coalesce(converted, 0) AS conversions,
       (20000 * registrations + visitors) // (2 * visitors) / 100 AS registration_rate,
       (20000 * converted + users) // (2 * users) / 100 AS conversion_rate
FROM clickstream_events LEFT JOIN site_outcomes USING (site_id)
WHERE ts >= TIMESTAMPTZ '2025-04-15 18:00:00+00' - INTERVAL 7 DAY
GROUP BY site_id, users, converted
