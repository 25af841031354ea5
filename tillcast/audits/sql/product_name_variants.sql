-- uses: typed_sales
SELECT
    product_id,
    name AS master_name,
    product_name,
    CASE
        WHEN product_name IS NULL THEN 'MISSING'
        WHEN lower(trim(product_name, ' ')) = lower(trim(name, ' ')) THEN 'CASE_OR_SPACE'
        ELSE 'OTHER'
    END AS kind,
    count(*) AS n_sales,
    sum(amount) AS revenue
FROM typed_sales
JOIN dim_product ON product_id = id
WHERE product_name IS DISTINCT FROM name
GROUP BY ALL
