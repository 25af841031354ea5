-- uses: transaction_keys
SELECT
    date_key, transaction_id,
    strftime(date_key + to_seconds(28800 + floor(50400 * u)), '%Y%m%d %H:%M:%S') AS drawn_sale_date
FROM (SELECT *, (('0x' || md5('42:time:' || key)[:8])::BIGINT + 0.5::DOUBLE) / 2 ^ 32 AS u FROM transaction_keys)
