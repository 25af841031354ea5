-- uses: typed_sales, observations
SELECT date_key, outcome, count(*) AS n_sales, sum(amount) AS revenue
FROM (
    SELECT
        s.date_key, amount,
        CASE
            WHEN s.store_id IS NULL THEN 'NULL_STORE'
            WHEN s.day IS NULL THEN 'BAD_DATE'
            WHEN EXISTS (FROM observations o WHERE o.store_id = s.store_id AND o.day = s.day) THEN 'MATCHED'
            WHEN s.store_id NOT IN (SELECT store_id FROM raw_weather) THEN 'STORE_WITHOUT_WEATHER'
            WHEN w.store_id IS NULL THEN 'NO_DOCUMENT'
            WHEN w."timestamp" IS NULL THEN 'NO_TIME'
            ELSE 'OTHER_DAY'
        END AS outcome
    FROM typed_sales s
    LEFT JOIN silver w ON s.store_id = w.store_id AND s.day = w.date_key
)
GROUP BY ALL
