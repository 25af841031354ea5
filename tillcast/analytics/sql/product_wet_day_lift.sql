-- uses: store_days
SELECT *, (wet_units / nullif(wet_days, 0)) / (nullif(dry_units, 0) / nullif(dry_days, 0)) AS lift
FROM (
    SELECT
        product_id,
        coalesce(sum(s.units) FILTER (is_wet), 0)::BIGINT AS wet_units,
        coalesce(sum(s.units) FILTER (NOT is_wet), 0)::BIGINT AS dry_units,
        (SELECT count(*) FROM store_days WHERE is_wet) AS wet_days,
        (SELECT count(*) FROM store_days WHERE NOT is_wet) AS dry_days
    FROM typed_sales s
    JOIN store_days d ON s.store_id = d.store_id AND s.day = d.sale_date
    WHERE is_wet IS NOT NULL AND product_id IS NOT NULL
    GROUP BY product_id
)
