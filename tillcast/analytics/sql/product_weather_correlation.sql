-- uses: store_days
WITH kept AS (
    SELECT * RENAME (sale_date AS day)
    FROM store_days
    WHERE temperature_celsius IS NOT NULL AND humidity_percent IS NOT NULL
),
sold AS (
    SELECT store_id, day, product_id, count(*) AS n_sold
    FROM typed_sales
    SEMI JOIN kept USING (store_id, day)
    WHERE product_id IS NOT NULL
    GROUP BY ALL
),
shares AS (
    SELECT *, coalesce(n_sold, 0) / n_sales AS share
    FROM (SELECT *, unnest((SELECT list(DISTINCT product_id) FROM sold)) AS product_id FROM kept)
    LEFT JOIN sold USING (store_id, day, product_id)
)
SELECT
    product_id,
    count(*) AS n_store_days,
    count(n_sold) AS n_selling_days,
    nullif(corr(share, temperature_celsius), 'NaN') AS temperature_corr,
    nullif(corr(share, humidity_percent), 'NaN') AS humidity_corr
FROM shares
GROUP BY product_id
