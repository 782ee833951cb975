WITH vault_orders AS (
    SELECT order_hash_key, l.user_hash_key, l.product_hash_key, d.final_price, d.load_date, d.seq
    FROM link_orders l JOIN sat_order_details d USING (order_hash_key)
), at_order AS (
    SELECT o.*, s.seq AS version_seq, s.name, s.city
    FROM vault_orders o
    LEFT JOIN sat_users s
        ON s.user_hash_key = o.user_hash_key
        AND (s.load_date < o.load_date OR (s.load_date = o.load_date AND s.seq <= o.seq))
    QUALIFY row_number() OVER (
        PARTITION BY o.order_hash_key ORDER BY s.load_date DESC, s.seq DESC
    ) = 1
)
SELECT order_hash_key, user_hash_key, final_price, load_date, version_seq, name, city
FROM at_order
