-- uses: site_outcomes
SELECT site_id, name AS site_name, token_symbol,
       count(DISTINCT session_id) FILTER (event_type = 'page_view') AS visitors,
       count(DISTINCT session_id) FILTER (page_type = 'register') AS register_views,
       coalesce(users, 0) AS registrations, coalesce(converted, 0) AS conversions,
       coalesce(spent, 0)::DECIMAL(25, 2) AS total_revenue,
       coalesce(100 * registrations / nullif(visitors, 0), 0) AS registration_rate,
       coalesce(100 * converted / users, 0) AS conversion_rate,
       TIMESTAMPTZ '2025-04-15 18:00:00+00' AS last_updated
FROM websites
LEFT JOIN (FROM clickstream_events WHERE ts >= TIMESTAMPTZ '2025-04-08 00:00:00+00') USING (site_id)
LEFT JOIN site_outcomes USING (site_id)
GROUP BY site_id, name, token_symbol, users, converted, spent
