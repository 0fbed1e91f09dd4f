-- uses: clickstream_events=click_arrivals window_metrics_backfill
SELECT * FROM window_metrics_backfill
