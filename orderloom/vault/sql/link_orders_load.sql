WITH firsts AS (
    SELECT * FROM staging_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
)
SELECT md5(coalesce(order_id::VARCHAR, 'None')) AS order_hash_key,
    md5(coalesce(user_id::VARCHAR, 'None')) AS user_hash_key,
    md5(coalesce(product_id::VARCHAR, 'None')) AS product_hash_key,
    load_date, 'WEB' AS record_source
FROM firsts
WHERE md5(coalesce(order_id::VARCHAR, 'None')) NOT IN (SELECT order_hash_key FROM link_orders)
