-- uses: gold
SELECT
    date_trunc('week', sale_date)::DATE AS week_start,
    weather_condition,
    count(*) AS n_rows,
    count(DISTINCT (store_id, sale_date)) AS n_store_days,
    sum(units_sold)::BIGINT AS units,
    sum(sales_amount) AS revenue,
    avg(temperature_celsius) AS avg_temperature,
    revenue::DOUBLE / n_store_days AS revenue_per_store_day
FROM gold
GROUP BY 1, 2
