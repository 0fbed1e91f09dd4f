SELECT site_id, daypart,
       CASE daypart WHEN 'business' THEN 1.5 WHEN 'shoulder' THEN 1.0 ELSE 0.3 END::DOUBLE AS weight,
       count(*) AS events, 100 * count(*) / sum(count(*)) OVER (PARTITION BY site_id) AS share_pct
FROM (
    SELECT site_id, CASE WHEN hour(ts) BETWEEN 9 AND 18 THEN 'business'
                         WHEN hour(ts) IN (6, 7, 8, 19, 20, 21, 22) THEN 'shoulder' ELSE 'night' END AS daypart
    FROM clickstream_events
)
GROUP BY site_id, daypart
