SELECT
    date_key, transaction_id,
    count(*) AS n_rows,
    count(DISTINCT [store_id, sale_date, product_id, product_name, units_sold, sales_amount]) AS n_versions,
    if(n_versions = 1, 'COPY', 'CONFLICT') AS kind
FROM raw_sales
WHERE transaction_id IS NOT NULL
GROUP BY date_key, transaction_id
HAVING n_rows > 1
