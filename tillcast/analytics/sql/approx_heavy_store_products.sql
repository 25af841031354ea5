-- uses: gold
SELECT *, (sum(approx_rows) OVER (PARTITION BY weather_condition))::BIGINT AS condition_rows
FROM (
    SELECT weather_condition, store_id, product_name, count(*) AS approx_rows
    FROM gold
    WHERE weather_condition IS NOT NULL AND product_name IS NOT NULL
    GROUP BY ALL
)
QUALIFY approx_rows >= 0.002 * condition_rows
