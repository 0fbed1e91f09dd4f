-- uses: checked_messages
SELECT log_offset, id AS conversion_id, user_id, (doc ->> 'amount_usd')::DOUBLE AS amount_usd,
       CASE WHEN coalesce(amount_usd, 0) < 100 THEN 'micro' WHEN amount_usd < 1000 THEN 'small'
            WHEN amount_usd < 10000 THEN 'medium' ELSE 'large' END AS conversion_category,
       (amount_usd > 10000) IS TRUE AS requires_review
FROM checked_messages
WHERE topic = 'conversions' AND well_formed
