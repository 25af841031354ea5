WITH calendar AS (
    SELECT
        store_id,
        unnest(
            (SELECT generate_series(min(date_key), max(date_key), INTERVAL 1 DAY) FROM raw_weather)
        )::DATE AS date_key
    FROM dim_store
),
lacking AS (
    SELECT *, date_key - (row_number() OVER (PARTITION BY store_id ORDER BY date_key))::INTEGER AS run
    FROM calendar
    ANTI JOIN raw_weather USING (store_id, date_key)
)
SELECT store_id, min(date_key) AS gap_start, max(date_key) AS gap_end, count(*)::INTEGER AS n_days
FROM lacking
GROUP BY store_id, run
