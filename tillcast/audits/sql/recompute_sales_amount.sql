-- uses: typed_sales
SELECT
    date_key, transaction_id, store_id, product_id,
    units AS units_sold,
    price AS unit_price,
    amount AS sales_amount,
    units * price::DECIMAL(28, 2) AS expected_amount,
    amount - expected_amount AS difference
FROM typed_sales
JOIN dim_product ON product_id = id
WHERE difference <> 0
