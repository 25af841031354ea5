-- uses: master_records
WITH edition AS (
    SELECT
        record['store_id'] AS store_id,
        {
            'city': record['city'],
            'province': record['province'],
            'latitude': try_cast(regexp_extract(record['latitude'], '^[-+.\deE\s]+$') AS DOUBLE),
            'longitude': try_cast(regexp_extract(record['longitude'], '^[-+.\deE\s]+$') AS DOUBLE),
            'region': record['Region']
        } AS fresh
    FROM master_records
    WHERE master = 'dim_store' AND record['store_id'] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record['store_id'] ORDER BY file_key DESC, line_no DESC) = 1
),
stored AS (
    SELECT store_id, struct_pack(city, province, latitude, longitude, region) AS known
    FROM dim_store
)
SELECT
    store_id,
    unnest(coalesce(fresh, known)),
    CASE
        WHEN known IS NULL THEN 'NEW'
        WHEN fresh IS NULL THEN 'REMOVED'
        WHEN fresh IS DISTINCT FROM known THEN 'CHANGED'
        ELSE 'SAME'
    END AS change
FROM edition
FULL JOIN stored USING (store_id)
