SELECT user_id, 'exp1' AS experiment_id,
       CASE ('0x' || md5(user_id || ':exp1')[:8])::BIGINT % 2 WHEN 0 THEN 'A' ELSE 'B' END AS variant
FROM (
    SELECT user_id FROM clickstream_events
    UNION SELECT user_id FROM user_registrations
    UNION SELECT user_id FROM conversion_events
)
WHERE user_id <> ''
