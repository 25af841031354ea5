-- uses: choice_weights, transaction_keys
WITH shares AS (
    SELECT
        kind, choice_id,
        sum(usable) OVER (PARTITION BY kind ORDER BY choice_id) / sum(usable) OVER (PARTITION BY kind) AS share
    FROM choice_weights
    WHERE usable > 0
),
draws AS (
    SELECT *, (('0x' || md5('42:' || kind || ':' || key)[:8])::BIGINT + 0.5::DOUBLE) / 2 ^ 32 AS u
    FROM (SELECT *, unnest(['store', 'product']) AS kind FROM transaction_keys)
)
SELECT
    date_key, transaction_id,
    max(choice_id) FILTER (d.kind = 'store') AS drawn_store_id,
    max(choice_id) FILTER (d.kind = 'product') AS drawn_product_id
FROM draws d
ASOF LEFT JOIN shares s ON d.kind = s.kind AND u < share
GROUP BY ALL
