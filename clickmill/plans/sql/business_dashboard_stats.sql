-- uses: purchases
WITH totals AS (
    SELECT (SELECT count(*) FROM user_registrations) AS total_users,
           (SELECT count(*) FROM user_registrations SEMI JOIN purchases USING (user_id)) AS buyers,
           coalesce(sum(amount_usd), 0)::DECIMAL(25, 2) AS total_revenue,
           (total_revenue * 100)::HUGEINT AS cents,
           count(DISTINCT user_id) AS paying_users
    FROM purchases
)
SELECT total_users, total_revenue, paying_users,
       ((sign(cents) * ((2 * abs(cents) + paying_users) // nullif(2 * paying_users, 0)))::DECIMAL(25, 0) * 0.01)
           ::DECIMAL(25, 2) AS revenue_per_paying_user,
       (20000 * buyers + total_users) // nullif(2 * total_users, 0) / 100 AS user_conversion_rate
FROM totals
