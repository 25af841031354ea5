-- uses: typed_sales, daily_weather
SELECT
    typed_sales.date_key, transaction_id, store_id,
    day AS sale_date,
    product_id, product_name,
    units AS units_sold,
    amount AS sales_amount,
    temp_celsius AS temperature_celsius,
    humidity_percent,
    weather_main AS weather_condition
FROM typed_sales
LEFT JOIN daily_weather USING (store_id, day)
