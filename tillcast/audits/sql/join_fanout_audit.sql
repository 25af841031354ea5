-- uses: store_days
SELECT
    store_id, sale_date, n_sales, n_observations,
    n_sales * n_observations AS gold_rows,
    (
        SELECT count(DISTINCT weather_main)
        FROM observations o
        WHERE o.store_id = d.store_id AND o.day = d.sale_date
    ) AS n_conditions,
    revenue,
    revenue * (n_observations - 1) AS overstated_revenue
FROM store_days d
WHERE n_observations > 1
