-- uses: store_days
SELECT *, n_sales / n_store_days AS sales_per_store_day
FROM (
    SELECT
        is_wet,
        isodow(day)::INTEGER AS iso_weekday,
        hour(sold_clock)::INTEGER AS sale_hour,
        count(*) AS n_sales,
        sum(amount) AS revenue
    FROM typed_sales s
    JOIN store_days d ON s.store_id = d.store_id AND s.day = d.sale_date
    GROUP BY ALL
)
JOIN (
    SELECT is_wet, isodow(sale_date)::INTEGER AS iso_weekday, count(*) AS n_store_days
    FROM store_days
    GROUP BY ALL
) USING (is_wet, iso_weekday)
