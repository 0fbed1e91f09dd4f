-- uses: purchases
SELECT referral_source, utm_campaign, count(DISTINCT r.user_id) AS registrations,
       count(DISTINCT r.user_id) FILTER (kyc_completed) AS kyc_users, count(DISTINCT p.user_id) AS buyers,
       coalesce(sum(amount_usd), 0)::DECIMAL(25, 2) AS revenue, 100 * buyers / registrations AS conversion_rate
FROM user_registrations r LEFT JOIN purchases p ON p.user_id = r.user_id
GROUP BY referral_source, utm_campaign
