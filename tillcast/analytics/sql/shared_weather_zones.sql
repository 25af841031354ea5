-- uses: store_distances
WITH RECURSIVE linked(store_id, member_id) AS (
    SELECT store_id, store_id
    FROM dim_store
    UNION
    SELECT linked.store_id, other_id
    FROM linked
    JOIN store_distances n ON n.store_id = member_id AND km <= 2
)
SELECT
    store_id,
    min(member_id) AS zone_id,
    count(*) AS zone_size,
    (SELECT count(*) FROM store_distances n WHERE n.store_id = linked.store_id AND km <= 2) AS n_neighbours
FROM linked
GROUP BY store_id
