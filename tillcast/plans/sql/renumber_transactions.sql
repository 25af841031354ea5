SELECT seq_no, printf('TRX%07d', seq_no) AS new_transaction_id, date_key, * EXCLUDE (seq_no, date_key)
FROM (
    SELECT
        *,
        row_number() OVER (
            ORDER BY date_key, transaction_id, store_id, sale_date, product_id, product_name, units_sold, sales_amount
        ) AS seq_no
    FROM raw_sales
)
