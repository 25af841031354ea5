-- uses: sales_records
SELECT
    try_cast(regexp_extract(object_key, 'date_key=(\d{4}-\d\d-\d\d)/', 1) AS DATE) AS date_key,
    problem,
    count(DISTINCT object_key) AS n_files,
    count(is_broken) AS n_records
FROM (
    SELECT
        object_key, is_broken,
        CASE
            WHEN h.header IS NULL THEN 'EMPTY_FILE'
            WHEN h.header <> h.expected THEN 'WRONG_HEADER'
            WHEN is_broken THEN 'BROKEN_RECORD'
        END AS problem
    FROM sales_headers h
    LEFT JOIN sales_records USING (object_key)
)
WHERE problem IS NOT NULL
GROUP BY ALL
