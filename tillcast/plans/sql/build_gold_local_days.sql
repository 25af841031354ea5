-- uses: typed_sales, silver
SELECT
    s.store_id,
    day AS date_key,
    product_name,
    units AS units_sold,
    amount AS sales_amount,
    temp_celsius AS temperature_celsius,
    humidity_percent,
    weather_main AS weather_condition,
    weather_desc AS weather_description,
    day AS sale_date
FROM typed_sales s
JOIN silver w ON s.store_id = w.store_id AND day = ("timestamp" + INTERVAL 7 HOUR)::DATE
