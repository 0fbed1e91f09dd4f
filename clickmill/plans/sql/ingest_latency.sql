-- uses: stored_events
SELECT table_name, day, len(sorted) AS row_count,
       sorted[(50 * row_count + 99) // 100] AS p50_seconds, sorted[(95 * row_count + 99) // 100] AS p95_seconds,
       sorted[-1] AS max_seconds, p95_seconds < 5 AS meets_target
FROM (
    SELECT table_name, created_at::DATE AS day, list_sort(list((epoch_us(created_at) - epoch_us(ts)) / 1e6)) AS sorted
    FROM stored_events GROUP BY ALL
)
