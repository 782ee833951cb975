WITH vault_orders AS (
    SELECT order_hash_key, l.user_hash_key, l.product_hash_key, d.final_price, d.load_date, d.seq
    FROM link_orders l JOIN sat_order_details d USING (order_hash_key)
), newest_order AS (
    SELECT *, count(*) OVER (PARTITION BY user_hash_key) AS n FROM vault_orders
    QUALIFY row_number() OVER (PARTITION BY user_hash_key ORDER BY load_date DESC, seq DESC) = 1
), last_version AS (
    SELECT *, count(*) OVER (PARTITION BY user_hash_key) AS n FROM sat_users
    QUALIFY row_number() OVER (PARTITION BY user_hash_key ORDER BY seq DESC) = 1
)
SELECT user_hash_key, h.user_id, v.name, v.city, o.final_price, o.load_date,
    o.n * v.n AS history_rows
FROM hub_users h
JOIN newest_order o USING (user_hash_key)
JOIN last_version v USING (user_hash_key)
