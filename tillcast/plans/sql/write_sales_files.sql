SELECT
    date_key,
    array_to_string(
        [
            CASE
                WHEN regexp_matches(field, '[,"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
                ELSE coalesce(field, '')
            END
            FOR field IN [transaction_id, store_id, sale_date, product_id, product_name, units_sold, sales_amount]
        ],
        ','
    ) AS csv_record
FROM raw_sales
