SELECT
    date_key,
    (
        row_number() OVER (
            PARTITION BY date_key
            ORDER BY transaction_id, store_id, sale_date, product_id, product_name, units_sold, sales_amount
        )
    )::INTEGER AS row_no,
    * EXCLUDE (date_key)
FROM raw_sales
QUALIFY row_no <= 5
