SELECT
    date_key, transaction_id, store_id, product_id,
    name AS product_name,
    category,
    price AS unit_price,
    base AS base_units
FROM raw_sales
LEFT JOIN dim_product ON product_id = id
