SELECT
    date_key, transaction_id, product_id,
    base AS base_units,
    CASE
        WHEN isfinite(base)
            THEN try_cast(
                greatest(1, round_even(base * (1 + 0.2 * sqrt(-2 * ln(u[1])) * cos(2 * pi() * u[2])), 0)) AS INTEGER
            )
    END AS drawn_units
FROM (
    SELECT DISTINCT
        date_key, transaction_id, product_id, base,
        [
            (
                ('0x' || md5('42:' || salt || ':' || date_key || '/' || transaction_id || '/' || id)[:8])::BIGINT
                    + 0.5::DOUBLE
            ) / 2 ^ 32
            FOR salt IN ['units1', 'units2']
        ] AS u
    FROM raw_sales
    JOIN dim_product ON product_id = id
    WHERE transaction_id IS NOT NULL
)
