SELECT *, 100 * events / sum(events) OVER () AS share_pct
FROM (
    SELECT row_number() OVER (ORDER BY count(*) DESC, country)::INT AS rank, country, count(*) AS events
    FROM clickstream_events
    WHERE country IS NOT NULL AND ts >= TIMESTAMPTZ '2025-04-15 18:00:00+00' - INTERVAL 24 HOUR
    GROUP BY country
    QUALIFY rank <= 10
)
