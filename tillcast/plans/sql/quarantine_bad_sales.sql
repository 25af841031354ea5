-- uses: typed_sales
SELECT *
FROM (
    SELECT
        transaction_id, s.store_id, sale_date, product_id, product_name, units_sold, sales_amount, date_key,
        concat_ws(
            ',',
            if(d.store_id IS NULL, 'STORE', NULL),
            if(day IS NULL, 'DATE', NULL),
            if(id IS NULL, 'PRODUCT', NULL),
            if(units IS NULL, 'UNITS', NULL),
            if(amount IS NULL, 'AMOUNT', NULL)
        ) AS reasons
    FROM typed_sales s
    LEFT JOIN dim_store d ON s.store_id = d.store_id
    LEFT JOIN dim_product ON product_id = id
)
WHERE reasons <> ''
