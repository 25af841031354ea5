-- uses: gold, decoded_messages
SELECT
    sale_date,
    count(*) FILTER (side = 'gold') AS gold_rows,
    sum(sales_amount) FILTER (side = 'gold') AS gold_revenue,
    count(*) FILTER (side = 'served') AS served_rows,
    sum(sales_amount) FILTER (side = 'served') AS served_revenue,
    count(DISTINCT request_id) AS n_requests,
    count(DISTINCT loaded_at) AS n_loads,
    CASE
        WHEN gold_rows + served_rows = 0 THEN 'NO_DATA'
        WHEN gold_rows = 0 THEN 'SERVED_ONLY'
        WHEN served_rows + n_requests = 0 THEN 'UNANNOUNCED'
        WHEN served_rows = 0 THEN 'PENDING'
        WHEN gold_rows = served_rows AND gold_revenue IS NOT DISTINCT FROM served_revenue THEN 'MATCH'
        ELSE 'MISMATCH'
    END AS state
FROM (
    SELECT 'gold' AS side, sale_date, sales_amount
    FROM gold
    UNION ALL BY NAME
    SELECT 'served' AS side, sale_date, sales_amount, loaded_at
    FROM served_facts
    UNION ALL BY NAME
    SELECT date_key AS sale_date, request_id
    FROM decoded_messages
)
WHERE sale_date IS NOT NULL
GROUP BY sale_date
