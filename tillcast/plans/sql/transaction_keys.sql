SELECT DISTINCT date_key, transaction_id, date_key || '/' || transaction_id AS key
FROM raw_sales
WHERE transaction_id IS NOT NULL
