-- uses: typed_sales
SELECT
    store_id,
    day AS sale_date,
    count(*) AS n_sales,
    sum(units)::BIGINT AS units,
    sum(amount) AS revenue,
    count(*) FILTER (date_key > day) AS n_late,
    max(date_key) AS last_folder
FROM typed_sales
WHERE store_id IS NOT NULL AND day IS NOT NULL
GROUP BY store_id, day
