-- uses: checked_messages
SELECT * FROM conversion_events
UNION ALL
SELECT lower(id), user_id, lower(doc ->> 'session_id'), ts, doc ->> 'conversion_type', site_id,
       (doc ->> 'amount_usd')::DECIMAL(15, 2), (doc ->> 'token_amount')::DECIMAL(20, 6), doc ->> 'payment_method',
       doc ->> 'funnel_stage', (doc ->> 'time_to_convert')::INT, (doc ->> 'previous_visits')::INT,
       doc ->> 'transaction_hash', doc ->> 'discount_code', doc ->> 'referrer_user_id', received_at
FROM checked_messages
WHERE topic = 'conversions' AND storable AND lower(id) NOT IN (SELECT conversion_id FROM conversion_events)
QUALIFY log_offset = min(log_offset) OVER (PARTITION BY lower(id))
