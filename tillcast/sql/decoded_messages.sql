SELECT
    *,
    CASE
        WHEN json_type(doc, '$.date_key') = 'VARCHAR' AND regexp_full_match(doc ->> '$.date_key', '\d{4}-\d\d-\d\d')
            THEN try_cast(doc ->> '$.date_key' AS DATE)
    END AS date_key
FROM (SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS doc FROM ready_messages)
