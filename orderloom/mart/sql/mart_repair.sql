WITH latest AS (
    SELECT * FROM sat_users
    QUALIFY row_number() OVER (PARTITION BY user_hash_key ORDER BY load_date DESC, seq DESC) = 1
), flat AS (
    SELECT left(order_hash_key, 8) AS order_ref, u.user_id, v.name AS user_name,
        v.city AS user_city, p.product_id, 'Product_' || p.product_id AS product_name,
        d.final_price AS price, d.load_date AS created_at
    FROM link_orders
    JOIN sat_order_details d USING (order_hash_key)
    JOIN hub_products p USING (product_hash_key)
    JOIN hub_users u USING (user_hash_key)
    JOIN latest v USING (user_hash_key)
)
SELECT 'delete' AS action, *
FROM (SELECT * FROM mart_orders EXCEPT ALL SELECT DISTINCT * FROM mart_orders)
UNION ALL
SELECT 'insert', *
FROM flat ANTI JOIN mart_orders USING (order_ref, created_at)
WHERE created_at <= (SELECT max(created_at) FROM mart_orders)
