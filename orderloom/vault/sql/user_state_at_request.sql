WITH vault_orders AS (
    SELECT order_hash_key, l.user_hash_key, l.product_hash_key, d.final_price, d.load_date, d.seq
    FROM link_orders l JOIN sat_order_details d USING (order_hash_key)
), bought AS (
    SELECT h.user_id, o.* FROM vault_orders o JOIN hub_users h USING (user_hash_key)
)
SELECT r.request_id, r.user_id, count(b.seq) AS order_count,
    coalesce(sum(b.final_price), 0)::DECIMAL(22, 2) AS spend,
    (
        SELECT s.city FROM sat_users s JOIN hub_users h USING (user_hash_key)
        WHERE h.user_id = r.user_id AND s.load_date <= r.requested_at
        ORDER BY s.load_date DESC, s.seq DESC LIMIT 1
    ) AS city
FROM history_requests r
LEFT JOIN bought b ON b.user_id = r.user_id AND b.load_date <= r.requested_at
GROUP BY r.request_id, r.user_id, r.requested_at
