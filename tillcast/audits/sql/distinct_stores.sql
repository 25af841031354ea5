SELECT DISTINCT date_key, store_id, coalesce(store_id IN (SELECT store_id FROM dim_store), false) AS in_master
FROM raw_sales
