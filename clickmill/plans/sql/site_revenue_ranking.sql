-- uses: purchases
SELECT row_number() OVER (ORDER BY coalesce(sum(amount_usd), 0) DESC, w.site_id)::INT AS rank, w.site_id, name,
       count(DISTINCT r.user_id) AS registrations, count(DISTINCT p.user_id) AS buyers,
       coalesce(sum(amount_usd), 0)::DECIMAL(25, 2) AS revenue,
       coalesce((20000 * buyers + registrations) // nullif(2 * registrations, 0) / 100, 0) AS conversion_rate
FROM websites w
LEFT JOIN user_registrations r ON r.site_id = w.site_id
LEFT JOIN purchases p ON p.user_id = r.user_id
GROUP BY w.site_id, name
QUALIFY rank <= 10
