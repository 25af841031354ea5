SELECT *, CASE WHEN isfinite(weight) AND weight > 0 THEN weight ELSE 0 END AS usable
FROM (
    SELECT 'store' AS kind, store_id AS choice_id, weight
    FROM dim_store
    UNION ALL
    SELECT 'product', id, prob_weight
    FROM dim_product
)
