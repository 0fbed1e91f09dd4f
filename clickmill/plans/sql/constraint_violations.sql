-- uses: topic_messages message_fields
WITH addresses AS (
    -- A trailing IPv4 address is rewritten as the two groups that it stands for.
    SELECT *, '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)' AS ipv4,
           regexp_replace(regexp_replace(lower(text), ':' || ipv4 || '$', ':0:0'), '[0-9a-f]{1,4}', '0', 'g') AS shape
    FROM message_fields
), judged AS (
    SELECT topic, log_offset, field, CASE
        WHEN sent_type = 'NULL' THEN CASE WHEN required THEN 'missing' END
        WHEN NOT CASE
            WHEN kind = 'int' THEN sent_type LIKE '%BIGINT' AND try_cast(text AS INT) IS NOT NULL
            WHEN kind = 'bigint' THEN sent_type LIKE '%BIGINT' AND try_cast(text AS BIGINT) IS NOT NULL
            WHEN kind IN ('double', 'dollars', 'tokens') THEN sent_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            WHEN kind = 'boolean' THEN sent_type = 'BOOLEAN'
            WHEN kind = 'object' THEN sent_type = 'OBJECT' AND list_has_all(['VARCHAR'], json_type(value, '$.*'))
            ELSE sent_type = 'VARCHAR' END THEN 'type'
        WHEN length(text) > max_length THEN 'length'
        WHEN kind = 'time' AND instant IS NULL THEN 'format'
        WHEN kind = 'uuid' AND NOT regexp_full_match(lower(text), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
            THEN 'format'
        WHEN kind = 'ip' AND NOT (
            regexp_full_match(text, ipv4) OR shape = '0:0:0:0:0:0:0:0'
            OR regexp_full_match(shape, '(0(:0)*)?::(0(:0)*)?') AND length(replace(shape, ':', '')) < 8
        ) THEN 'format'
        WHEN kind = 'dollars' AND try_cast(text AS DECIMAL(15, 2)) IS NULL THEN 'range'
        WHEN kind = 'tokens' AND try_cast(text AS DECIMAL(20, 6)) IS NULL THEN 'range'
    END AS reason
    FROM addresses
)
SELECT * FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT topic, log_offset, 'payload', 'unreadable' FROM topic_messages WHERE doc IS NULL
