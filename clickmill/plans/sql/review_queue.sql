SELECT c.conversion_id, c.user_id, c.site_id, c.ts, c.amount_usd, r.user_id IS NOT NULL AS is_registered,
       kyc_completed, verification_tier, count(e.conversion_id) AS earlier_conversions,
       coalesce(sum(e.amount_usd), 0)::DECIMAL(25, 2) AS earlier_spend_usd
FROM conversion_events c
LEFT JOIN user_registrations r ON r.user_id = c.user_id
LEFT JOIN conversion_events e ON e.user_id = c.user_id AND e.ts < c.ts
WHERE c.amount_usd > 10000
GROUP BY ALL
