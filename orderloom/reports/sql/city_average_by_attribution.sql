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
), latest AS (
    SELECT * FROM sat_users
    QUALIFY row_number() OVER (PARTITION BY user_hash_key ORDER BY load_date DESC, seq DESC) = 1
), pairs AS (
    SELECT 'all' AS attribution, city, final_price
    FROM vault_orders JOIN sat_users USING (user_hash_key)
    UNION ALL
    SELECT 'latest', city, final_price FROM vault_orders JOIN latest USING (user_hash_key)
    UNION ALL
    SELECT 'as_of', city, final_price FROM at_order WHERE version_seq IS NOT NULL
)
SELECT attribution, city, count(*) AS pair_count,
    sum(final_price)::DOUBLE / nullif(count(final_price), 0) AS average_check
FROM pairs
GROUP BY attribution, city
