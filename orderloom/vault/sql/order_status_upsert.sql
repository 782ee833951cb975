WITH candidates AS (
    SELECT order_hash_key, final_price, status, load_date, seq, true AS is_stored
    FROM sat_order_details
    UNION ALL
    SELECT md5(coalesce(order_id::VARCHAR, 'None')), price, status, load_date, seq, false
    FROM staging_orders
)
SELECT order_hash_key, final_price, status, load_date, seq,
    CASE
        WHEN is_stored THEN 'kept'
        WHEN bool_or(is_stored) OVER (PARTITION BY order_hash_key) THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY order_hash_key ORDER BY seq DESC, is_stored DESC
) = 1
