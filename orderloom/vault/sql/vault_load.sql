WITH keyed AS (
    SELECT seq,
        md5(coalesce(user_id::VARCHAR, 'None')) AS user_hash_key,
        md5(coalesce(product_id::VARCHAR, 'None')) AS product_hash_key,
        md5(coalesce(order_id::VARCHAR, 'None')) AS order_hash_key
    FROM staging_orders
)
SELECT *,
    seq = min(seq) OVER (PARTITION BY user_hash_key)
        AND user_hash_key NOT IN (SELECT user_hash_key FROM hub_users) AS new_user,
    seq = min(seq) OVER (PARTITION BY product_hash_key)
        AND product_hash_key NOT IN (SELECT product_hash_key FROM hub_products) AS new_product,
    seq = min(seq) OVER (PARTITION BY order_hash_key)
        AND order_hash_key NOT IN (SELECT order_hash_key FROM link_orders) AS new_link,
    seq = min(seq) OVER (PARTITION BY order_hash_key)
        AND order_hash_key NOT IN (SELECT order_hash_key FROM sat_order_details) AS new_details,
    seq NOT IN (SELECT seq FROM sat_users) AS new_version
FROM keyed
