-- uses: click_arrivals
SELECT log_offset, ts AS alert_time, 'high_traffic_spike' AS alert_type, site_id,
       count(*) OVER (PARTITION BY site_id ORDER BY epoch_us(ts) RANGE BETWEEN 299999999 PRECEDING AND 1 PRECEDING)
           + row_number() OVER (PARTITION BY site_id, ts ORDER BY log_offset) AS event_count,
       5::DOUBLE AS window_minutes, CASE WHEN event_count > 2000 THEN 'high' ELSE 'medium' END AS severity
FROM click_arrivals
QUALIFY event_count > 1000
