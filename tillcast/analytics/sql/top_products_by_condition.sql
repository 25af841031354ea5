-- uses: gold
SELECT
    store_id, weather_condition,
    (
        row_number() OVER (PARTITION BY store_id, weather_condition ORDER BY revenue DESC, product_name)
    )::INTEGER AS place,
    product_name, revenue, n_rows
FROM (
    SELECT store_id, weather_condition, product_name, sum(sales_amount) AS revenue, count(*) AS n_rows
    FROM gold
    WHERE weather_condition IS NOT NULL AND product_name IS NOT NULL AND sales_amount IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 3
