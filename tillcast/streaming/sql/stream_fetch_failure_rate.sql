SELECT
    time_bucket(INTERVAL 10 MINUTE, timezone('UTC', called_at)) AS window_start,
    count(*) AS n_calls,
    count(*) FILTER (http_status IS NULL OR http_status >= 400) AS n_failed,
    count(*) FILTER (http_status IS NULL) AS n_unanswered,
    count(*) FILTER (http_status = 429) AS n_throttled,
    n_failed / n_calls AS failure_rate
FROM weather_replies
GROUP BY 1
