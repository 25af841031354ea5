-- uses: typed_sales, daily_weather
SELECT
    store_id,
    day AS sale_date,
    n_sales, units, revenue,
    coalesce(n_observations, 0) AS n_observations,
    temp_celsius AS temperature_celsius,
    humidity_percent,
    weather_main AS weather_condition,
    weather_main IN ('Rain', 'Drizzle', 'Thunderstorm') AS is_wet
FROM (
    SELECT store_id, day, count(*) AS n_sales, sum(units)::BIGINT AS units, sum(amount) AS revenue
    FROM typed_sales
    WHERE store_id IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN daily_weather USING (store_id, day)
