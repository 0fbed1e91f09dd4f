WITH visits AS (
    SELECT site_id, user_id, min(ts) AS ts FROM clickstream_events
    WHERE event_type = 'page_view' AND user_id <> '' GROUP BY ALL
), wallets AS (
    SELECT v.site_id, v.user_id, r.user_id AS registered, min(w.ts) AS ts
    FROM visits v
    LEFT JOIN user_registrations r ON r.site_id = v.site_id AND r.user_id = v.user_id AND r.ts >= v.ts
    LEFT JOIN conversion_events w
        ON w.site_id = v.site_id AND w.user_id = v.user_id AND w.ts >= r.ts AND conversion_type = 'wallet_connect'
    GROUP BY ALL
)
SELECT w.site_id, count(DISTINCT w.user_id) AS visited, count(DISTINCT registered) AS signed_up,
       count(DISTINCT w.user_id) FILTER (w.ts IS NOT NULL) AS connected, count(DISTINCT p.user_id) AS purchased
FROM wallets w
LEFT JOIN conversion_events p
    ON p.site_id = w.site_id AND p.user_id = w.user_id AND p.ts >= w.ts AND conversion_type = 'presale_participate'
GROUP BY w.site_id
