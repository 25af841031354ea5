SELECT
    object_key, md5, size_bytes,
    count(*) OVER copies AS n_copies,
    first(object_key) OVER (copies ORDER BY landed_at, object_key) AS original_key,
    object_key <> original_key AS is_duplicate
FROM (SELECT *, md5(content) AS md5, strlen(content) AS size_bytes FROM lake_files)
WINDOW copies AS (PARTITION BY md5, size_bytes)
