-- uses: checked_messages
SELECT * FROM user_registrations
UNION ALL
SELECT lower(id), user_id, ts, doc ->> 'email', doc ->> 'wallet_address',
       coalesce(to_json(map_from_entries(list_sort(map_entries(
           coalesce(doc -> 'social_handles', '{}')::MAP(VARCHAR, VARCHAR)))))::VARCHAR, 'null'),
       coalesce(doc -> 'consent_marketing', 'false')::BOOLEAN, coalesce(doc -> 'consent_data', 'true')::BOOLEAN,
       doc ->> 'country', doc ->> 'ip_address', site_id, doc ->> 'referral_source',
       coalesce(doc -> 'kyc_completed', 'false')::BOOLEAN, coalesce(doc -> 'verification_tier', '"basic"') ->> '$',
       doc ->> 'utm_source', doc ->> 'utm_medium', doc ->> 'utm_campaign', received_at
FROM checked_messages
WHERE topic = 'user-registrations' AND storable AND user_id NOT IN (SELECT user_id FROM user_registrations)
QUALIFY log_offset = min(log_offset) OVER (PARTITION BY user_id)
