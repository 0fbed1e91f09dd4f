SELECT event_id,
       CASE WHEN user_agent IS NULL THEN NULL WHEN user_agent LIKE '%iPad%' THEN 'tablet'
            WHEN regexp_matches(user_agent, 'Mobile|iPhone') THEN 'mobile' ELSE 'desktop' END AS agent_device,
       CASE WHEN user_agent IS NULL THEN NULL WHEN user_agent LIKE '%Chrome%' THEN 'Chrome'
            WHEN user_agent LIKE '%Firefox%' THEN 'Firefox' ELSE 'Safari' END AS agent_browser,
       agent_device = device_type AS device_agrees,
       agent_browser = browser AS browser_agrees
FROM clickstream_events
