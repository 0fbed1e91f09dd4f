-- uses: ingest_clickstream ingest_registrations ingest_conversions
WITH traffic AS (
    SELECT site_id, count(DISTINCT session_id) AS sessions FROM ingest_clickstream
    WHERE event_type = 'page_view' AND ts >= TIMESTAMPTZ '2025-04-09 00:00:00+00'
    GROUP BY site_id
)
SELECT w.site_id, coalesce(sessions, 0) AS visitors, count(DISTINCT r.user_id) AS registrations,
       count(DISTINCT c.user_id) AS conversions, coalesce(sum(amount_usd), 0)::DECIMAL(25, 2) AS total_revenue,
       coalesce(100 * registrations / sessions, 0) AS registration_rate,
       coalesce(100 * conversions / nullif(registrations, 0), 0) AS conversion_rate
FROM websites w
LEFT JOIN traffic t ON t.site_id = w.site_id
LEFT JOIN ingest_registrations r ON r.site_id = w.site_id
LEFT JOIN ingest_conversions c ON c.user_id = r.user_id
GROUP BY w.site_id, sessions
