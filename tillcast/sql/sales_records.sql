-- uses: sales_headers, csv_records
SELECT sales_headers.*, fields, is_broken
FROM sales_headers
JOIN csv_records ON origin = 'lake' AND file_key = object_key
