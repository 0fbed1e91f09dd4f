WITH facts AS (
    SELECT 'click' AS fact, ts, site_id, country, device_type, session_id, user_id, event_type, page_load_time,
           session_duration
    FROM clickstream_events
    UNION ALL BY NAME SELECT 'signup' AS fact, ts, site_id, country FROM user_registrations
    UNION ALL BY NAME SELECT 'conversion' AS fact, c.ts, c.site_id, country, amount_usd
    FROM conversion_events c LEFT JOIN user_registrations USING (user_id)
), placed AS (
    SELECT *, {grain_minutes: grain, window_start: time_bucket(to_minutes(grain), ts), site_id: site_id,
               country: nullif(country, ''), device_type: nullif(device_type, '')} AS cell
    FROM (SELECT *, unnest([5, 15, 60, 1440]) AS grain FROM facts)
), sessions AS (
    SELECT cell, avg(longest) AS duration,
           100 * count(*) FILTER (views = 1) / nullif(count(*) FILTER (views > 0), 0) AS bounced
    FROM (
        SELECT cell, max(session_duration) AS longest, count(*) FILTER (event_type = 'page_view') AS views
        FROM placed GROUP BY cell, session_id
    )
    GROUP BY cell
)
SELECT unnest(cell), count(*) FILTER (fact = 'click') AS total_events,
       count(DISTINCT session_id) AS unique_sessions, count(DISTINCT user_id) AS unique_users,
       count(*) FILTER (event_type = 'page_view') AS page_views,
       count(*) FILTER (fact = 'signup') AS registrations, count(*) FILTER (fact = 'conversion') AS conversions,
       coalesce(sum(amount_usd), 0)::DECIMAL(25, 2) AS total_revenue_usd,
       coalesce(duration, 0) AS avg_session_duration, coalesce(avg(page_load_time), 0) AS avg_page_load_time,
       coalesce(bounced, 0) AS bounce_rate, coalesce(100 * conversions / nullif(registrations, 0), 0) AS conversion_rate
FROM placed JOIN sessions USING (cell)
GROUP BY cell, duration, bounced
