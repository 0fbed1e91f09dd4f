WITH padded AS (
    -- The outer joins give an empty table one row, so that its columns are still listed.
    SELECT 'clickstream_events' AS table_name, ts, to_json(t) AS doc
    FROM (SELECT e.* FROM (SELECT 1) LEFT JOIN clickstream_events e ON true) t
    UNION ALL SELECT 'user_registrations', ts, to_json(t)
    FROM (SELECT e.* FROM (SELECT 1) LEFT JOIN user_registrations e ON true) t
    UNION ALL SELECT 'conversion_events', ts, to_json(t)
    FROM (SELECT e.* FROM (SELECT 1) LEFT JOIN conversion_events e ON true) t
)
SELECT table_name, column_name, count(ts) AS row_count, count(ts) FILTER (cell IS NULL) AS null_count,
       count(*) FILTER (cell = '') AS empty_count, null_count / nullif(row_count, 0) AS null_rate
FROM (SELECT table_name, ts, unnest(json_keys(doc)) AS column_name, unnest(doc ->> '$.*') AS cell FROM padded)
GROUP BY table_name, column_name
