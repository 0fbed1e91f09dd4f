-- Every known key of every readable message, with its column's constraints and what was sent.
-- uses: topic_messages
WITH known (topic, field, kind, required, max_length) AS (VALUES
    ('clickstream-events', 'event_id', 'uuid', true, NULL),
    ('clickstream-events', 'session_id', 'uuid', true, NULL),
    ('clickstream-events', 'user_id', 'text', false, 100),
    ('clickstream-events', 'timestamp', 'time', true, NULL),
    ('clickstream-events', 'event_type', 'text', true, 50),
    ('clickstream-events', 'page_type', 'text', true, 50),
    ('clickstream-events', 'page_url', 'text', true, NULL),
    ('clickstream-events', 'referrer', 'text', false, NULL),
    ('clickstream-events', 'user_agent', 'text', false, NULL),
    ('clickstream-events', 'ip_address', 'ip', false, NULL),
    ('clickstream-events', 'country', 'text', false, 100),
    ('clickstream-events', 'city', 'text', false, 100),
    ('clickstream-events', 'device_type', 'text', false, 20),
    ('clickstream-events', 'browser', 'text', false, 50),
    ('clickstream-events', 'session_duration', 'int', false, NULL),
    ('clickstream-events', 'page_load_time', 'double', false, NULL),
    ('clickstream-events', 'site_id', 'bigint', true, NULL),
    ('clickstream-events', 'site_name', 'text', true, 100),
    ('clickstream-events', 'button_clicked', 'text', false, 100),
    ('clickstream-events', 'form_filled', 'text', false, 100),
    ('clickstream-events', 'scroll_depth', 'double', false, NULL),
    ('clickstream-events', 'bounce', 'boolean', false, NULL),
    ('clickstream-events', 'schema_version', 'text', false, NULL),
    ('user-registrations', 'registration_id', 'uuid', true, NULL),
    ('user-registrations', 'user_id', 'text', true, 100),
    ('user-registrations', 'timestamp', 'time', true, NULL),
    ('user-registrations', 'email', 'text', true, 255),
    ('user-registrations', 'wallet_address', 'text', false, 100),
    ('user-registrations', 'social_handles', 'object', false, NULL),
    ('user-registrations', 'consent_marketing', 'boolean', false, NULL),
    ('user-registrations', 'consent_data', 'boolean', false, NULL),
    ('user-registrations', 'country', 'text', false, 100),
    ('user-registrations', 'ip_address', 'ip', false, NULL),
    ('user-registrations', 'site_id', 'bigint', true, NULL),
    ('user-registrations', 'referral_source', 'text', false, 100),
    ('user-registrations', 'kyc_completed', 'boolean', false, NULL),
    ('user-registrations', 'verification_tier', 'text', false, 20),
    ('user-registrations', 'utm_source', 'text', false, NULL),
    ('user-registrations', 'utm_medium', 'text', false, NULL),
    ('user-registrations', 'utm_campaign', 'text', false, NULL),
    ('user-registrations', 'schema_version', 'text', false, NULL),
    ('conversions', 'conversion_id', 'uuid', true, NULL),
    ('conversions', 'user_id', 'text', true, 100),
    ('conversions', 'session_id', 'uuid', true, NULL),
    ('conversions', 'timestamp', 'time', true, NULL),
    ('conversions', 'conversion_type', 'text', true, 50),
    ('conversions', 'site_id', 'bigint', true, NULL),
    ('conversions', 'amount_usd', 'dollars', false, NULL),
    ('conversions', 'token_amount', 'tokens', false, NULL),
    ('conversions', 'payment_method', 'text', false, 20),
    ('conversions', 'funnel_stage', 'text', false, 50),
    ('conversions', 'time_to_convert', 'int', false, NULL),
    ('conversions', 'previous_visits', 'int', false, NULL),
    ('conversions', 'transaction_hash', 'text', false, NULL),
    ('conversions', 'discount_code', 'text', false, NULL),
    ('conversions', 'referrer_user_id', 'text', false, NULL),
    ('conversions', 'schema_version', 'text', false, NULL)
), sent AS (
    SELECT known.*, log_offset, doc -> field AS value, doc ->> field AS text,
           coalesce(json_type(doc, '$.' || field), 'NULL') AS sent_type
    FROM topic_messages JOIN known USING (topic)
    WHERE doc IS NOT NULL
)
SELECT *, CASE WHEN kind = 'time' AND regexp_full_match(
        text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
    THEN try_cast(text AS TIMESTAMPTZ) END AS instant
FROM sent
