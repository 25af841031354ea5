-- uses: store_days
SELECT
    store_id,
    sale_date AS date_key,
    latitude, longitude,
    latitude IS NOT NULL AND longitude IS NOT NULL AS can_request,
    n_sales
FROM store_days
JOIN dim_store USING (store_id)
WHERE n_observations = 0
