WITH vault_orders AS (
    SELECT order_hash_key, l.user_hash_key, l.product_hash_key, d.final_price, d.load_date, d.seq
    FROM link_orders l JOIN sat_order_details d USING (order_hash_key)
)
SELECT u.user_id, s.name AS user_name, s.city AS user_city, o.final_price::VARCHAR AS price,
    'Product_' || p.product_id AS product_name
FROM vault_orders o
JOIN hub_products p USING (product_hash_key)
JOIN hub_users u USING (user_hash_key)
JOIN sat_users s USING (user_hash_key)
WHERE o.load_date > (SELECT max(load_date) FROM sat_order_details) - INTERVAL 5 MINUTE
