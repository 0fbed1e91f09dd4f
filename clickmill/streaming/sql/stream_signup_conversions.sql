-- uses: checked_messages
WITH signups AS (
    SELECT * FROM checked_messages WHERE topic = 'user-registrations' AND storable
    QUALIFY log_offset = min(log_offset) OVER (PARTITION BY user_id)
), conversions AS (
    SELECT * FROM checked_messages WHERE topic = 'conversions' AND storable
    QUALIFY log_offset = min(log_offset) OVER (PARTITION BY lower(id))
)
SELECT lower(c.id) AS conversion_id, user_id, c.doc ->> 'conversion_type' AS conversion_type, s.site_id,
       (epoch_us(c.ts) - epoch_us(s.ts)) // 1000000 AS elapsed_seconds
FROM conversions c JOIN signups s USING (user_id)
WHERE c.ts >= s.ts + INTERVAL 600 SECOND
