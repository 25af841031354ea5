-- uses: judged_replies
WITH answers AS (
    SELECT *
    FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id, date_key ORDER BY reply_id) AS attempt
        FROM judged_replies
    )
    WHERE attempt <= 4 AND http_status IS NOT NULL
    QUALIFY attempt = min(attempt) OVER (PARTITION BY store_id, date_key)
),
requests AS (
    SELECT
        store_id,
        unnest((SELECT list(DISTINCT date_key) FROM weather_replies)) AS date_key,
        latitude, longitude,
        latitude IS NOT NULL AND longitude IS NOT NULL AS can_call
    FROM dim_store
)
SELECT
    store_id, date_key, latitude, longitude,
    CASE WHEN can_call THEN coalesce(attempt, 4) ELSE 0 END::INTEGER AS attempts,
    CASE WHEN can_call AND is_good THEN 'success' ELSE 'error' END AS status,
    CASE
        WHEN can_call AND is_good
            THEN 'raw/weather/date_key=' || date_key || '/store_id=' || store_id || '/weather_data.json'
    END AS path,
    CASE WHEN can_call AND is_good THEN body END AS body,
    CASE
        WHEN NOT can_call THEN 'The store has no coordinates.'
        WHEN http_status IS NULL THEN 'No answer in 4 calls.'
        WHEN http_status >= 400 THEN 'The service answered with status ' || http_status || '.'
        WHEN NOT is_good THEN 'The answer is not valid JSON.'
    END AS message
FROM requests
LEFT JOIN answers USING (store_id, date_key)
