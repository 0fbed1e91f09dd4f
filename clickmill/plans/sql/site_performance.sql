-- uses: site_outcomes
SELECT row_number() OVER (ORDER BY coalesce(spent, 0) DESC, site_id)::INT AS rank, site_id, name,
       count(DISTINCT session_id) AS sessions, coalesce(users, 0) AS registrations,
       coalesce(spent, 0)::DECIMAL(25, 2) AS revenue
FROM websites JOIN clickstream_events USING (site_id) LEFT JOIN site_outcomes USING (site_id)
WHERE ts >= TIMESTAMPTZ '2025-04-15 18:00:00+00' - INTERVAL 7 DAY
GROUP BY site_id, name, users, spent
