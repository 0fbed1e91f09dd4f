-- uses: clickstream_events=click_arrivals session_windows_backfill
SELECT * FROM session_windows_backfill
