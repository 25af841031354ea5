-- uses: silver
SELECT
    store_id, date_key,
    "timestamp" AS observed_at,
    ("timestamp"::DATE - date_key)::INTEGER AS days_off,
    CASE
        WHEN "timestamp" IS NULL THEN 'NO_TIME'
        WHEN ("timestamp" + INTERVAL 7 HOUR)::DATE = date_key THEN 'ZONE'
        WHEN days_off > 0 THEN 'BACKFILLED'
        ELSE 'STALE'
    END AS verdict
FROM silver
WHERE "timestamp"::DATE IS DISTINCT FROM date_key
