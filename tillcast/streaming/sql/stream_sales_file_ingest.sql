-- uses: sales_records
SELECT
    h.object_key,
    if(h.header = h.expected, 'LOADED', 'REFUSED') AS status,
    count(*) FILTER (NOT is_broken) AS n_rows,
    count(*) FILTER (is_broken) AS n_broken,
    sum(
        try_cast(regexp_extract(fields[7], '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DECIMAL(18, 2))
    ) FILTER (NOT is_broken) AS revenue
FROM sales_headers h
LEFT JOIN sales_records r ON h.object_key = r.object_key AND r.header = r.expected
GROUP BY 1, 2
