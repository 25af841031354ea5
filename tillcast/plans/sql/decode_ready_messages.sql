-- uses: decoded_messages
SELECT
    message_id, request_id,
    CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN doc ->> '$.status' END AS status,
    CASE WHEN json_type(doc, '$.layer') = 'VARCHAR' THEN doc ->> '$.layer' END AS layer,
    date_key,
    'gold/date_key=' || date_key || '/' AS gold_prefix,
    CASE
        WHEN doc IS NULL THEN 'BAD_JSON'
        WHEN coalesce(json_type(doc, '$.date_key'), 'NULL') = 'NULL' THEN 'NO_DAY'
        WHEN date_key IS NULL THEN 'BAD_DAY'
    END AS problem
FROM decoded_messages
