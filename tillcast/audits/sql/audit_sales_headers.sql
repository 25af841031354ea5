-- uses: sales_headers
SELECT
    object_key,
    coalesce(array_to_string(header, ','), '') AS actual,
    coalesce(array_to_string(lacking, ','), '') AS missing,
    coalesce(array_to_string(unexpected, ','), '') AS extra,
    CASE
        WHEN header IS NULL THEN 'EMPTY'
        WHEN header = expected THEN 'OK'
        WHEN len(lacking) + len(unexpected) > 0 THEN 'NAMES'
        ELSE 'ORDER'
    END AS verdict
FROM (
    SELECT
        *,
        [name FOR name IN expected IF NOT list_contains(coalesce(header, []), name)] AS lacking,
        [
            name FOR name, place IN header IF NOT list_contains(expected, name) AND list_position(header, name) = place
        ] AS unexpected
    FROM sales_headers
)
