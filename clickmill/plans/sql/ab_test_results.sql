-- uses: purchases
WITH arms AS (
    SELECT r.site_id,
           count(DISTINCT r.user_id) FILTER (in_a) AS users_a, count(DISTINCT r.user_id) FILTER (NOT in_a) AS users_b,
           count(DISTINCT p.user_id) FILTER (in_a) AS buyers_a, count(DISTINCT p.user_id) FILTER (NOT in_a) AS buyers_b,
           coalesce(sum(amount_usd) FILTER (in_a), 0)::DECIMAL(25, 2) AS revenue_a,
           coalesce(sum(amount_usd) FILTER (NOT in_a), 0)::DECIMAL(25, 2) AS revenue_b,
           count(DISTINCT p.user_id) / count(DISTINCT r.user_id) AS pooled
    FROM (SELECT *, ('0x' || md5(user_id || ':exp1')[:8])::BIGINT % 2 = 0 AS in_a FROM user_registrations) r
    LEFT JOIN purchases p ON p.user_id = r.user_id
    GROUP BY r.site_id
)
SELECT * EXCLUDE (pooled), CASE WHEN users_a > 0 AND users_b > 0 AND pooled NOT IN (0, 1) THEN
    (buyers_b / users_b - buyers_a / users_a) / sqrt(pooled * (1 - pooled) * (1 / users_a + 1 / users_b))
END AS z_score
FROM arms
