-- uses: checked_messages click_arrivals enrich_registrations stream_traffic_spikes
SELECT topic, coalesce(site_id, 0) AS site_id, count(*) AS records
FROM (
    SELECT 'processed-clickstream' AS topic, site_id FROM click_arrivals
    UNION ALL SELECT 'processed-registrations', site_id FROM enrich_registrations
    UNION ALL SELECT 'processed-conversions', site_id FROM checked_messages WHERE topic = 'conversions' AND well_formed
    UNION ALL SELECT 'metrics-5min', site_id FROM click_arrivals GROUP BY site_id, time_bucket(INTERVAL 5 MINUTE, ts)
    UNION ALL SELECT 'metrics-15min', site_id FROM click_arrivals GROUP BY site_id, time_bucket(INTERVAL 15 MINUTE, ts)
    UNION ALL SELECT 'metrics-hourly', site_id FROM click_arrivals GROUP BY site_id, date_trunc('hour', ts)
    UNION ALL SELECT 'anomalies', site_id FROM stream_traffic_spikes
)
GROUP BY 1, 2
