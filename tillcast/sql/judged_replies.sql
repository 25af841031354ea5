SELECT *, coalesce(http_status < 400 AND json_valid(body), false) AS is_good
FROM weather_replies
