SELECT conversion_id, user_id, conversion_type, r.site_id,
       (epoch_us(c.ts) - epoch_us(r.ts)) // 1000000 AS elapsed_seconds
FROM conversion_events c JOIN user_registrations r USING (user_id)
WHERE c.ts >= r.ts + INTERVAL 600 SECOND
