WITH RECURSIVE referred AS (
    SELECT user_id, first(referrer_user_id ORDER BY ts, conversion_id) AS referrer_user_id
    FROM conversion_events c
    WHERE conversion_type = 'referral_signup' AND c.referrer_user_id NOT IN ('', user_id)
    GROUP BY user_id
), descended AS (
    SELECT user_id, referrer_user_id AS root_user_id, 1 AS depth
    FROM referred WHERE referrer_user_id NOT IN (SELECT user_id FROM referred)
    UNION ALL
    SELECT r.user_id, root_user_id, depth + 1 FROM descended d JOIN referred r ON r.referrer_user_id = d.user_id
)
SELECT * FROM referred LEFT JOIN descended USING (user_id)
