-- uses: well_formed_clicks
SELECT log_offset, event_id, session_id, site_id,
       regexp_matches(regexp_replace(user_agent, '[^ -~]', '?', 'g'), 'bot|spider|crawler|scraper', 'i') IS TRUE
           AS is_bot,
       CASE WHEN coalesce(session_duration, 0) < 30 THEN 'quick_visit'
            WHEN session_duration < 300 THEN 'short_session'
            WHEN session_duration < 1800 THEN 'medium_session' ELSE 'long_session' END AS session_length_category
FROM well_formed_clicks
WHERE accepted
