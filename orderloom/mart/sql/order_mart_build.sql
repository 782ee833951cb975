WITH firsts AS (
    SELECT * FROM staging_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
), latest AS (
    SELECT * FROM staging_orders
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY load_date DESC, seq DESC) = 1
)
SELECT left(md5(coalesce(o.order_id::VARCHAR, 'None')), 8) AS order_ref, o.user_id, u.user_name,
    u.user_city, o.product_id, 'Product_' || o.product_id AS product_name, o.price,
    o.load_date AS created_at
FROM firsts o JOIN latest u ON u.user_id IS NOT DISTINCT FROM o.user_id
