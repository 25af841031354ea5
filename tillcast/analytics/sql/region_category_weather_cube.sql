-- uses: store_days
SELECT
    grouping(region, category, weather_condition)::INTEGER AS rolled_up,
    region, category, weather_condition,
    count(*) AS n_sales,
    count(DISTINCT s.store_id) AS n_stores,
    sum(s.units)::BIGINT AS units,
    sum(amount) AS revenue
FROM typed_sales s
JOIN store_days d ON s.store_id = d.store_id AND s.day = d.sale_date
LEFT JOIN dim_store ON dim_store.store_id = s.store_id
LEFT JOIN dim_product ON product_id = id
GROUP BY CUBE (region, category, weather_condition)
HAVING count(*) > 0
