WITH vault_orders AS (
    SELECT order_hash_key, l.user_hash_key, l.product_hash_key, d.final_price, d.load_date, d.seq
    FROM link_orders l JOIN sat_order_details d USING (order_hash_key)
), taken AS (
    SELECT *,
        load_date + to_microseconds((120000000 - epoch_us(load_date) % 120000000) % 120000000)
            + to_minutes(later) AS run_at
    FROM vault_orders, (VALUES (0), (2), (4), (6)) steps (later)
    WHERE load_date > run_at - INTERVAL 5 MINUTE
)
SELECT run_at, count(DISTINCT order_hash_key) AS order_count, count(s.seq) AS line_count,
    coalesce(sum(final_price) FILTER (s.seq IS NOT NULL), 0)::DECIMAL(38, 2) AS price_sum
FROM taken o
LEFT JOIN sat_users s ON s.user_hash_key = o.user_hash_key AND s.load_date <= o.run_at
GROUP BY run_at
