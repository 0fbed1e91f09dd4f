-- uses: checked_messages message_fields
WITH symbols (field, allowed) AS (VALUES
    ('event_type', 'page_view click scroll form_interaction download video_play'),
    ('page_type', 'homepage whitepaper team roadmap tokenomics presale register kyc dashboard faq contact '
                  || 'blog news community'),
    ('device_type', 'desktop mobile tablet'),
    ('referral_source', 'google twitter reddit telegram facebook direct email affiliate'),
    ('verification_tier', 'basic advanced premium institutional'),
    ('conversion_type', 'wallet_connect presale_participate newsletter_signup whitepaper_download kyc_complete '
                        || 'referral_signup social_follow community_join'),
    ('payment_method', 'ETH BTC USDT USDC BNB MATIC credit_card bank_transfer'),
    ('funnel_stage', 'awareness interest consideration purchase retention advocacy')
)
SELECT topic, log_offset, field, CASE
    WHEN field = 'timestamp' AND instant IS NULL THEN 'timestamp'
    WHEN field = 'email' AND NOT regexp_full_match(text, '[^@\s\v]+@[^@\s\v]+\.[^@\s\v]+') THEN 'email'
    WHEN field = 'wallet_address' AND NOT regexp_full_match(text, '0x[0-9a-fA-F]{40}') THEN 'wallet'
    WHEN kind IN ('dollars', 'tokens') AND try_cast(text AS DOUBLE) <= 0 THEN 'amount'
    WHEN NOT list_contains(string_split(allowed, ' '), text) THEN 'enum'
END AS rule
FROM message_fields JOIN checked_messages USING (topic, log_offset) LEFT JOIN symbols USING (field)
WHERE well_formed AND sent_type <> 'NULL' AND rule IS NOT NULL
