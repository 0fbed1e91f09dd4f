-- uses: site_outcomes
SELECT site_id, site_name,
       count(DISTINCT session_id) FILTER (event_type = 'page_view') AS visitors,
       count(DISTINCT session_id) FILTER (page_type = 'register') AS register_views,
       coalesce(users, 0) AS registrations, coalesce(converted, 0) AS conversions,
       coalesce(100 * registrations / nullif(visitors, 0), 0) AS registration_rate,
       coalesce(100 * converted / users, 0) AS conversion_rate,
       TIMESTAMPTZ '2025-04-15 18:00:00+00' AS last_updated
FROM clickstream_events LEFT JOIN site_outcomes USING (site_id)
WHERE ts >= TIMESTAMPTZ '2025-04-08 00:00:00+00'
GROUP BY site_id, site_name, users, converted
