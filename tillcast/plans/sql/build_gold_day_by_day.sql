-- uses: typed_sales, observations
SELECT
    typed_sales.date_key AS run_date,
    store_id,
    day AS date_key,
    product_name,
    units AS units_sold,
    amount AS sales_amount,
    temp_celsius AS temperature_celsius,
    humidity_percent,
    weather_main AS weather_condition,
    weather_desc AS weather_description,
    day AS sale_date
FROM typed_sales
JOIN observations USING (store_id, day, date_key)
