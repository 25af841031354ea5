-- uses: collect_store_weather
SELECT
    store_id, date_key,
    try_cast(body ->> '$.main.temp' AS DOUBLE) AS temp_celsius,
    try_cast(trunc(try_cast(body ->> '$.main.humidity' AS DOUBLE)) AS INTEGER) AS humidity_percent,
    try_cast(body ->> '$.wind.speed' AS DOUBLE) AS wind_speed,
    body ->> '$.weather[0].main' AS weather_main,
    body ->> '$.weather[0].description' AS weather_desc,
    try(make_timestamp(CASE WHEN dt > 1000000000000 THEN dt // 1000 ELSE dt END * 1000000)) AS "timestamp"
FROM (
    SELECT
        *,
        CASE WHEN json_type(body, '$.dt') IN ('BIGINT', 'UBIGINT') THEN try_cast(body ->> '$.dt' AS BIGINT) END AS dt
    FROM collect_store_weather
    WHERE status = 'success'
)
