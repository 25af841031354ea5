-- uses: silver
SELECT *, "timestamp"::DATE AS day
FROM silver
WHERE "timestamp" IS NOT NULL
