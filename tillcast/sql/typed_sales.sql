SELECT *, sold_clock::DATE AS day
FROM (
    SELECT
        raw_sales.*,
        CASE
            WHEN regexp_full_match(sale_date, '\d{8} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND sale_date NOT LIKE '0000%'
                THEN try_strptime(sale_date, '%Y%m%d %H:%M:%S')
        END AS sold_clock,
        try_cast(regexp_extract(units_sold, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS units,
        try_cast(
            regexp_extract(sales_amount, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DECIMAL(18, 2)
        ) AS amount
    FROM raw_sales
)
