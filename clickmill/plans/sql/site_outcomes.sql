-- What the users who signed up on each site have done since.
SELECT r.site_id, count(DISTINCT r.user_id) AS users, count(DISTINCT c.user_id) AS converted,
       sum(c.amount_usd) AS spent
FROM user_registrations r LEFT JOIN conversion_events c ON c.user_id = r.user_id
GROUP BY r.site_id
