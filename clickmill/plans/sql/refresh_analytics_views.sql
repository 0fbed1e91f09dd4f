-- uses: active_sessions top_pages_today conversion_funnel
SELECT 'current_active_sessions' AS view_name, site_id, count(*) AS row_count,
       sum(a.active_sessions)::BIGINT AS total, NULL::BIGINT AS converted_users, last_updated
FROM active_sessions a GROUP BY site_id, last_updated
UNION ALL
SELECT 'top_pages_today', site_id, count(*), sum(page_views)::BIGINT, NULL, last_updated
FROM top_pages_today GROUP BY site_id, last_updated
UNION ALL
SELECT 'conversion_funnel', site_id, 1, visitors, conversions, last_updated FROM conversion_funnel
