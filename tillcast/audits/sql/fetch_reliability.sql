-- uses: judged_replies
SELECT
    date_key, region,
    count(*) AS n_calls,
    count(*) FILTER (http_status IS NULL) AS n_unanswered,
    count(*) FILTER (http_status >= 400) AS n_http_errors,
    count(*) FILTER (http_status < 400 AND NOT is_good) AS n_bad_bodies,
    count(*) FILTER (is_good) AS n_good,
    count(DISTINCT store_id) AS n_stores,
    count(DISTINCT store_id) FILTER (is_good AND NOT began_well) AS stores_recovered,
    count(DISTINCT store_id) - count(DISTINCT store_id) FILTER (is_good) AS stores_failed
FROM (
    SELECT *, first(is_good) OVER (PARTITION BY date_key, store_id ORDER BY reply_id) AS began_well
    FROM judged_replies
)
LEFT JOIN dim_store USING (store_id)
GROUP BY ALL
