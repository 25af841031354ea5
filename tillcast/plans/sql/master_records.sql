-- uses: csv_records
SELECT
    regexp_extract(file_key, '^(dim_store|dim_product)(_\d+)?\.csv$', 1) AS master,
    file_key, line_no,
    map(header, list_transform(fields, lambda field: nullif(field, ''))) AS record
FROM csv_records
WHERE origin = 'source' AND master <> '' AND NOT is_broken
