-- uses: typed_sales
SELECT
    date_key, target_date,
    strftime(target_date, 'raw/sales/date_key=%Y-%m-%d/sales_data_%Y%m%d.csv') AS target_path,
    (date_key - target_date)::INTEGER AS days_late,
    count(*) AS n_rows,
    count(*) - count(day) AS n_undated,
    strftime(min(sold_clock), '%Y%m%d %H:%M:%S') AS first_sale,
    strftime(max(sold_clock), '%Y%m%d %H:%M:%S') AS last_sale
FROM (SELECT *, coalesce(day, date_key) AS target_date FROM typed_sales)
GROUP BY date_key, target_date
