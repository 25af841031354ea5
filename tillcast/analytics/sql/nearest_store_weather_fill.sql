-- uses: store_days, store_distances
SELECT
    d.store_id, sale_date, n_sales,
    other_id AS donor_store_id,
    km AS distance_km,
    temp_celsius AS temperature_celsius,
    weather_main AS weather_condition
FROM store_days d
LEFT JOIN (
    SELECT n.*, day, temp_celsius, weather_main
    FROM store_distances n
    JOIN daily_weather w ON w.store_id = other_id
    WHERE km <= 10
) donors ON donors.store_id = d.store_id
    AND day = sale_date
WHERE n_observations = 0
QUALIFY row_number() OVER (PARTITION BY d.store_id, sale_date ORDER BY km, other_id) = 1
