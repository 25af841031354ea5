-- uses: store_days
SELECT
    d.store_id, d.sale_date, d.revenue,
    count(*) AS days_7d,
    count(*) FILTER (w.is_wet) AS wet_days_7d,
    sum(w.revenue) AS revenue_7d,
    avg(w.temperature_celsius) AS temperature_7d,
    b.revenue AS revenue_week_before
FROM store_days d
JOIN store_days w ON w.store_id = d.store_id AND w.sale_date BETWEEN d.sale_date - 6 AND d.sale_date
LEFT JOIN store_days b ON b.store_id = d.store_id AND b.sale_date = d.sale_date - 7
GROUP BY ALL
