-- uses: gold
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY band_start) AS share_of_band
FROM (
    SELECT
        try_cast(floor(temperature_celsius / 5) * 5 AS BIGINT) AS band_start,
        product_name,
        count(*) AS n_rows,
        sum(units_sold)::BIGINT AS units,
        sum(sales_amount) AS revenue
    FROM gold
    WHERE temperature_celsius IS NOT NULL
    GROUP BY ALL
)
