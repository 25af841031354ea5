-- uses: typed_sales, observations
SELECT
    date_key AS run_date,
    count(*) FILTER (stage = 'weather') AS weather_rows,
    count(*) FILTER (stage = 'sales') AS sales_rows,
    count(*) FILTER (stage = 'gold') AS gold_rows,
    sales_rows - gold_rows AS dropped_rows
FROM (
    SELECT date_key, 'weather' AS stage
    FROM raw_weather
    UNION ALL
    SELECT date_key, 'sales'
    FROM raw_sales
    UNION ALL
    SELECT date_key, 'gold'
    FROM typed_sales
    JOIN observations USING (date_key, store_id, day)
)
GROUP BY date_key
