-- uses: sales_records
SELECT
    picked[1] AS transaction_id,
    picked[2] AS store_id,
    picked[3] AS sale_date,
    picked[4] AS product_id,
    picked[5] AS product_name,
    picked[6] AS units_sold,
    picked[7] AS sales_amount,
    nullif(
        array_to_string(
            [
                name || '=' || fields[list_position(names, name)]
                FOR name IN list_sort(names)
                IF NOT list_contains(expected, name) AND fields[list_position(names, name)] <> ''
            ],
            ';'
        ),
        ''
    ) AS extra_fields,
    object_key
FROM (
    SELECT *, [nullif(fields[list_position(names, name)], '') FOR name IN expected] AS picked
    FROM (SELECT *, [lower(name) FOR name IN header] AS names FROM sales_records WHERE NOT is_broken)
    WHERE list_unique(names) = len(names)
)
