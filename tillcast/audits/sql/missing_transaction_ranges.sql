SELECT date_key, previous + 1 AS first_missing, number - 1 AS last_missing, number - previous - 1 AS n_missing
FROM (
    SELECT *, lag(number, 1, 0) OVER (PARTITION BY date_key ORDER BY number) AS previous
    FROM (
        SELECT date_key, transaction_id[4:]::BIGINT AS number
        FROM raw_sales
        WHERE regexp_full_match(transaction_id, 'TRX\d{7,18}')
    )
)
WHERE n_missing > 0
