-- uses: store_days
WITH spells AS (
    SELECT
        store_id,
        min(sale_date) AS spell_start,
        max(sale_date) AS spell_end,
        count(*)::INTEGER AS n_days,
        sum(n_sales)::BIGINT AS n_sales,
        sum(revenue) AS revenue
    FROM (
        SELECT *, sale_date - (row_number() OVER (PARTITION BY store_id ORDER BY sale_date))::INTEGER AS run
        FROM store_days
        WHERE is_wet
    )
    GROUP BY store_id, run
)
SELECT spells.*, d.n_sales AS sales_day_after
FROM spells
LEFT JOIN store_days d ON d.store_id = spells.store_id AND d.sale_date = spell_end + 1
