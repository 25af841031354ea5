WITH located AS (SELECT * FROM dim_store WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
SELECT
    a.store_id,
    b.store_id AS other_id,
    2 * 6371 * asin(
        sqrt(
            least(
                1,
                sin(radians(b.latitude - a.latitude) / 2) ^ 2
                    + cos(radians(a.latitude)) * cos(radians(b.latitude))
                        * sin(radians(b.longitude - a.longitude) / 2) ^ 2
            )
        )
    ) AS km
FROM located a
JOIN located b ON a.store_id <> b.store_id AND b.latitude BETWEEN a.latitude - 0.1 AND a.latitude + 0.1
