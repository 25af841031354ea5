-- uses: store_days
SELECT *, CASE WHEN n_sales >= 2 * median_sales THEN 'HIGH' WHEN n_sales <= median_sales / 2 THEN 'LOW' END AS direction
FROM (
    SELECT
        store_id, sale_date, is_wet, n_sales,
        count(*) OVER peers AS n_peers,
        median(n_sales) OVER peers AS median_sales
    FROM store_days
    WHERE is_wet IS NOT NULL
    WINDOW peers AS (PARTITION BY store_id, is_wet)
)
WHERE n_peers >= 7 AND direction IS NOT NULL
