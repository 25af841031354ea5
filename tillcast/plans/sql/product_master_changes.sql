-- uses: master_records
WITH edition AS (
    SELECT
        record['id'] AS id,
        {
            'name': record['name'], 'price': try_cast(record['price'] AS DECIMAL(18, 2)), 'category': record['category']
        } AS fresh
    FROM master_records
    WHERE master = 'dim_product' AND record['id'] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record['id'] ORDER BY file_key DESC, line_no DESC) = 1
),
stored AS (
    SELECT id, struct_pack(name, price, category) AS known
    FROM dim_product
)
SELECT
    id,
    unnest(coalesce(fresh, known)),
    CASE
        WHEN known IS NULL THEN 'NEW'
        WHEN fresh IS NULL THEN 'REMOVED'
        WHEN fresh IS DISTINCT FROM known THEN 'CHANGED'
        ELSE 'SAME'
    END AS change
FROM edition
FULL JOIN stored USING (id)
