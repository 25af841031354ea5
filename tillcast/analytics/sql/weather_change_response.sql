-- uses: store_days
SELECT
    a.weather_condition AS from_condition,
    b.weather_condition AS to_condition,
    count(*) AS n_pairs,
    sum(a.n_sales)::BIGINT AS sales_before,
    sum(b.n_sales)::BIGINT AS sales_after,
    count(*) FILTER (b.n_sales > a.n_sales) AS n_rises,
    sales_after / sales_before AS sales_ratio
FROM store_days a
JOIN store_days b ON a.store_id = b.store_id AND b.sale_date = a.sale_date + 1
WHERE a.weather_condition IS NOT NULL AND b.weather_condition IS NOT NULL
GROUP BY 1, 2
