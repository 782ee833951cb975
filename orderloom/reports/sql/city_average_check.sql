WITH firsts AS (
    SELECT * FROM staging_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
), latest AS (
    SELECT * FROM staging_orders
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY load_date DESC, seq DESC) = 1
)
SELECT u.user_city, count(*) AS order_count,
    sum(o.price)::DOUBLE / nullif(count(o.price), 0) AS average_check
FROM firsts o JOIN latest u ON u.user_id IS NOT DISTINCT FROM o.user_id
GROUP BY u.user_city
