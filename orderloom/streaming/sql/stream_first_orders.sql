WITH firsts AS (
    SELECT * FROM staging_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
)
SELECT md5(coalesce(order_id::VARCHAR, 'None')) AS order_hash_key, seq, order_id, user_id, price,
    status, load_date
FROM firsts
WHERE md5(coalesce(order_id::VARCHAR, 'None')) NOT IN (SELECT order_hash_key FROM link_orders)
