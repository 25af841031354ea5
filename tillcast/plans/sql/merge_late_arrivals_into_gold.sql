-- uses: typed_sales, observations
SELECT *, (sum(rows_added) OVER (PARTITION BY date_key ORDER BY run_date))::BIGINT AS rows_after
FROM (
    SELECT
        greatest(s.date_key, o.date_key) AS run_date,
        day AS date_key,
        count(*) AS rows_added,
        sum(amount) AS amount_added
    FROM typed_sales s
    JOIN observations o USING (store_id, day)
    GROUP BY 1, 2
)
