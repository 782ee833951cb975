SELECT order_hash_key, left(order_hash_key, 8) AS order_ref, user_hash_key,
    count(*) OVER (PARTITION BY left(order_hash_key, 8)) AS orders_sharing
FROM link_orders
QUALIFY orders_sharing > 1
