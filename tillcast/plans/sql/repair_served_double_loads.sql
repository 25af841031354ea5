SELECT * REPLACE (timezone('UTC', loaded_at) AS loaded_at)
FROM (SELECT * FROM served_facts QUALIFY sale_date IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY sale_date))
