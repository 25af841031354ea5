-- uses: typed_sales, observations
WITH readings AS (
    SELECT *
    FROM observations
    QUALIFY date_key = max(date_key) OVER (PARTITION BY store_id, "timestamp")
),
matched AS (
    SELECT
        s.*,
        r."timestamp",
        temp_celsius, weather_main,
        date_diff('second', r."timestamp", sold_at) AS age,
        age <= 48 * 3600 AS is_fresh
    FROM (SELECT *, sold_clock - INTERVAL 7 HOUR AS sold_at FROM typed_sales) s
    ASOF LEFT JOIN readings r ON s.store_id = r.store_id AND sold_at >= r."timestamp"
)
SELECT
    date_key, transaction_id, store_id,
    amount AS sales_amount,
    sold_at,
    if(is_fresh, "timestamp", NULL) AS observed_at,
    if(is_fresh, age, NULL) AS age_seconds,
    if(is_fresh, temp_celsius, NULL) AS temperature_celsius,
    if(is_fresh, weather_main, NULL) AS weather_condition
FROM matched
