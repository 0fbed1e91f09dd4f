SELECT p.conversion_id, p.user_id, p.site_id, p.amount_usd, count(c.event_id) AS touches,
       first(c.referrer ORDER BY c.ts, c.event_id) AS first_referrer,
       last(c.referrer ORDER BY c.ts, c.event_id) AS last_referrer, max(c.ts) AS last_touch_ts
FROM conversion_events p
LEFT JOIN (FROM clickstream_events WHERE user_id <> '' AND referrer <> '') c
    ON c.user_id = p.user_id AND c.site_id = p.site_id AND c.ts <= p.ts
WHERE p.conversion_type = 'presale_participate'
GROUP BY 1, 2, 3, 4
