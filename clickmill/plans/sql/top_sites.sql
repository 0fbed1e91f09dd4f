WITH recent AS (
    SELECT *, (try_cast(page_load_time::VARCHAR AS DECIMAL(18, 9)) * 1000000000::HUGEINT)::HUGEINT AS nanos
    FROM clickstream_events
    WHERE ts >= TIMESTAMPTZ '2025-04-15 18:00:00+00' - INTERVAL 24 HOUR
)
SELECT row_number() OVER (ORDER BY count(event_id) DESC, site_id)::INT AS rank, site_id, name, token_symbol,
       count(event_id) AS events, count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users,
       sign(sum(nanos)) * ((abs(sum(nanos)) // nullif(count(nanos), 0) + 5000000) // 10000000) / 100 AS avg_load_time
FROM websites LEFT JOIN recent USING (site_id)
GROUP BY site_id, name, token_symbol
QUALIFY rank <= 10
