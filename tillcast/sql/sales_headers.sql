-- uses: csv_lines
SELECT
    object_key,
    fields AS header,
    ['transaction_id', 'store_id', 'sale_date', 'product_id', 'product_name', 'units_sold', 'sales_amount'] AS expected
FROM lake_files
LEFT JOIN csv_lines ON origin = 'lake' AND file_key = object_key AND line_no = 1
WHERE starts_with(object_key, 'raw/sales/date_key=')
