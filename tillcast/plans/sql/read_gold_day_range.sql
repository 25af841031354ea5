-- uses: gold
SELECT * EXCLUDE (date_key)
FROM gold
WHERE date_key BETWEEN DATE '2024-02-26' AND DATE '2024-03-03'
