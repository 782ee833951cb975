WITH firsts AS (
    SELECT * FROM staging_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id, seq) = 1
), entered AS (
    SELECT * FROM firsts f
    WHERE load_date > greatest(
        (SELECT max(load_date) FROM firsts earlier WHERE earlier.batch_id < f.batch_id),
        TIMESTAMPTZ '1970-01-01 00:00:00+00'
    )
), profiles AS (
    SELECT d.batch_id, v.user_id, v.user_name, v.user_city
    FROM (SELECT DISTINCT batch_id FROM staging_orders) d
    JOIN staging_orders v ON v.batch_id <= d.batch_id
    QUALIFY row_number() OVER (
        PARTITION BY d.batch_id, v.user_id ORDER BY v.load_date DESC, v.seq DESC
    ) = 1
)
SELECT left(md5(coalesce(o.order_id::VARCHAR, 'None')), 8) AS order_ref, o.user_id, p.user_name,
    p.user_city, o.product_id, 'Product_' || o.product_id AS product_name, o.price,
    o.load_date AS created_at
FROM entered o
JOIN profiles p ON p.batch_id = o.batch_id AND p.user_id IS NOT DISTINCT FROM o.user_id
