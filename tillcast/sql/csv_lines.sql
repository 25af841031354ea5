SELECT
    origin, file_key, line_no,
    list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) AS fields,
    regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",][^,]*|))*') AS is_closed
FROM (
    SELECT origin, file_key, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT
            *,
            list_filter(
                regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'), lambda line: line <> ''
            ) AS lines
        FROM (
            SELECT 'lake' AS origin, object_key AS file_key, content
            FROM lake_files
            UNION ALL
            SELECT 'source', file_name, content
            FROM source_files
        )
    )
)
