-- uses: observations
SELECT
    store_id,
    "timestamp" AS observed_at,
    date_key, temp_celsius, humidity_percent, weather_main,
    count(*) OVER (PARTITION BY store_id) AS n_observations
FROM observations
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY "timestamp" DESC, date_key DESC) = 1
