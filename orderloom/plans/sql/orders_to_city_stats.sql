WITH firsts AS (
    SELECT * FROM staging_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id, seq) = 1
), runs AS (
    SELECT batch_id,
        (SELECT max(load_date) FROM firsts f WHERE f.batch_id <= d.batch_id) AS run_at
    FROM (SELECT DISTINCT batch_id FROM staging_orders) d
), archived AS MATERIALIZED (
    SELECT r.batch_id, o.user_id, o.price
    FROM runs r
    JOIN firsts o ON o.batch_id <= r.batch_id AND o.load_date > r.run_at - INTERVAL 5 MINUTE
)
SELECT v.user_city, count(*) AS line_count,
    sum(o.price)::DOUBLE / nullif(count(o.price), 0) AS average_check
FROM archived o
JOIN staging_orders v ON v.user_id IS NOT DISTINCT FROM o.user_id AND v.batch_id <= o.batch_id
GROUP BY v.user_city
