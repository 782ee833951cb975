WITH vault_orders AS (
    SELECT order_hash_key, l.user_hash_key, l.product_hash_key, d.final_price, d.load_date, d.seq
    FROM link_orders l JOIN sat_order_details d USING (order_hash_key)
), history AS (
    SELECT h.user_id,
        row_number() OVER (
            PARTITION BY h.user_id ORDER BY o.load_date DESC, o.seq DESC, s.seq DESC
        ) AS position,
        s.name, s.city, o.final_price, o.load_date
    FROM hub_users h
    JOIN vault_orders o ON o.user_hash_key = h.user_hash_key
    JOIN sat_users s ON s.user_hash_key = h.user_hash_key
    WHERE h.user_id IN (SELECT user_id FROM history_requests)
)
SELECT * FROM history
