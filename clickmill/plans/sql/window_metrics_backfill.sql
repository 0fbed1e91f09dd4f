WITH placed AS (
    SELECT *, time_bucket(to_minutes(window_minutes), ts) AS window_start,
           (try_cast(nullif(page_load_time, 0)::VARCHAR AS DECIMAL(18, 9)) * 1000000000::HUGEINT)::HUGEINT AS nanos
    FROM (SELECT *, unnest([5, 15, 60]) AS window_minutes FROM clickstream_events)
), totals AS (
    SELECT window_minutes, window_start, site_id, count(*) AS total_events,
           count(DISTINCT nullif(session_id, '')) AS unique_sessions,
           count(DISTINCT nullif(user_id, '')) AS unique_users,
           count(*) FILTER (event_type = 'page_view') AS page_views,
           sign(sum(nanos)) * ((abs(sum(nanos)) // nullif(count(nanos), 0) + 5000000) // 10000000) / 100 AS load_time
    FROM placed GROUP BY ALL
), bounces AS (
    SELECT window_minutes, window_start, site_id,
           (20000 * count(*) FILTER (views = 1) + count(*)) // (2 * count(*)) / 100 AS bounced
    FROM (
        SELECT window_minutes, window_start, site_id, session_id, count(*) AS views
        FROM placed WHERE event_type = 'page_view' GROUP BY ALL
    )
    GROUP BY ALL
), counted AS (
    SELECT window_minutes, window_start, site_id, facet, coalesce(name, 'unknown') AS entry, count(*) AS events
    FROM (SELECT *, unnest(['device', 'country']) AS facet, unnest([device_type, country]) AS name FROM placed)
    GROUP BY ALL
), listed AS (
    SELECT window_minutes, window_start, site_id,
           list(entry || '=' || events ORDER BY events DESC, entry) FILTER (facet = 'device') AS by_device,
           list(entry || '=' || events ORDER BY events DESC, entry) FILTER (facet = 'country') AS by_country
    FROM counted GROUP BY ALL
)
SELECT window_minutes, window_start, window_start + to_minutes(window_minutes) AS window_end, site_id,
       total_events, unique_sessions, unique_users, page_views,
       coalesce(load_time, 0) AS avg_page_load_time, coalesce(bounced, 0) AS bounce_rate,
       array_to_string(by_device, ';') AS devices, array_to_string(by_country, ';') AS countries,
       array_to_string(by_country[:5], ';') AS top_countries
FROM totals
JOIN listed USING (window_minutes, window_start, site_id)
LEFT JOIN bounces USING (window_minutes, window_start, site_id)
