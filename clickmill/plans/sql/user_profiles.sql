WITH browsing AS (
    SELECT user_id, min(ts) AS first_seen, max(ts) AS last_seen, count(DISTINCT session_id) AS sessions,
           count(*) FILTER (event_type = 'page_view') AS views,
           list_sort(list(DISTINCT device_type) FILTER (device_type <> '')) AS devices
    FROM clickstream_events GROUP BY user_id
), durations AS (
    SELECT user_id, sum(longest)::BIGINT AS seconds
    FROM (SELECT user_id, session_id, max(session_duration) AS longest FROM clickstream_events GROUP BY ALL)
    GROUP BY user_id
), favourites AS (
    SELECT user_id, list(site_id ORDER BY events DESC, site_id)[:3] AS sites
    FROM (SELECT user_id, site_id, count(*) AS events FROM clickstream_events GROUP BY ALL)
    GROUP BY user_id
), spending AS (
    SELECT user_id, count(*) AS conversions, sum(amount_usd) AS spent FROM conversion_events GROUP BY user_id
)
SELECT user_id, email, wallet_address, country, ts AS registration_date, first_seen, last_seen,
       coalesce(sessions, 0) AS total_sessions, coalesce(views, 0) AS total_page_views,
       coalesce(seconds, 0) AS total_time_spent, coalesce(conversions, 0) AS conversion_count,
       coalesce(spent, 0)::DECIMAL(25, 2) AS total_spent_usd, coalesce(sites, []) AS preferred_sites,
       coalesce(devices, []) AS device_types, consent_marketing IS TRUE AS marketing_consent,
       CASE WHEN kyc_completed THEN 'completed' ELSE 'pending' END AS kyc_status, 0.5::DOUBLE AS risk_score
FROM user_registrations
LEFT JOIN browsing USING (user_id)
LEFT JOIN durations USING (user_id)
LEFT JOIN favourites USING (user_id)
LEFT JOIN spending USING (user_id)
