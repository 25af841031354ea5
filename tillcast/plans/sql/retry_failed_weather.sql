-- uses: collect_store_weather, judged_replies
WITH failed AS (
    SELECT store_id, date_key, attempts AS earlier_attempts FROM collect_store_weather WHERE status = 'error'
),
answers AS (
    SELECT store_id, date_key, place - earlier_attempts AS attempt, http_status, body, is_good
    FROM failed
    JOIN (
        SELECT *, row_number() OVER (PARTITION BY store_id, date_key ORDER BY reply_id) AS place FROM judged_replies
    ) USING (store_id, date_key)
    WHERE earlier_attempts > 0 AND attempt BETWEEN 1 AND 4 AND http_status IS NOT NULL
    QUALIFY attempt = min(attempt) OVER (PARTITION BY store_id, date_key)
)
SELECT
    store_id, date_key, earlier_attempts,
    CASE WHEN earlier_attempts > 0 THEN coalesce(attempt, 4) ELSE 0 END::INTEGER AS attempts,
    CASE WHEN is_good THEN 'success' ELSE 'error' END AS status,
    CASE
        WHEN is_good THEN 'raw/weather/date_key=' || date_key || '/store_id=' || store_id || '/weather_data.json'
    END AS path,
    CASE WHEN is_good THEN body END AS body,
    CASE
        WHEN earlier_attempts = 0 THEN 'The store has no coordinates.'
        WHEN http_status IS NULL THEN 'No answer in 4 calls.'
        WHEN http_status >= 400 THEN 'The service answered with status ' || http_status || '.'
        WHEN NOT is_good THEN 'The answer is not valid JSON.'
    END AS message
FROM failed
LEFT JOIN answers USING (store_id, date_key)
