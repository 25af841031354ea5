-- uses: observations
SELECT *, count(*) OVER (PARTITION BY store_id, day) AS n_observations
FROM observations
QUALIFY row_number() OVER (PARTITION BY store_id, day ORDER BY "timestamp" DESC, date_key DESC) = 1
