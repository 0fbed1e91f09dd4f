-- uses: checked_messages
WITH signups AS (
    SELECT registration_id, email, user_id FROM user_registrations
    UNION ALL SELECT id, doc ->> 'email', user_id FROM checked_messages WHERE topic = 'user-registrations' AND storable
), claims (key_name, key_value, holder) AS (
    SELECT 'registration_id', lower(registration_id), user_id FROM signups
    UNION ALL SELECT 'email', email, user_id FROM signups
    UNION ALL SELECT 'domain', domain, site_id::VARCHAR FROM websites
    UNION ALL SELECT 'domain', domain, site_id::VARCHAR FROM website_feed WHERE site_id IS NOT NULL
)
SELECT key_name, key_value, count(DISTINCT holder) AS owners, count(*) AS occurrences
FROM claims
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING owners > 1
